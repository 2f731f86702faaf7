"""Distributed training of sparse linear models.

The matrix is packed once into row shards (`shards`). Features are partitioned into parts (`parts`), and
each round sends weights from parts to shards and gradients back (`exchange`). Two algorithms build on
that exchange: block coordinate descent for a fixed number of rounds (`descent`), and a working-set
optimizer that stops once convergence is certified (`optimizer`).
"""
