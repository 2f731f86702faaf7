"""Ingest a stream of LIBSVM lines into a matrix partitioned by feature block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lariat.functions.libsvm import MALFORMED, OK, parse_libsvm
from lariat.operators.matrix import explode_to_cells
from lariat.sources.block_store import feature_block_id, repartition_by_block
from lariat.streaming.runner import BatchAppendTable, start_foreach_batch


class LibsvmIngest:
    """Appends valid lines to the `cells` (partitioned by block) and `labels` tables, and malformed ones to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, num_blocks: int):
        self.folder, self.num_blocks = folder, num_blocks
        cell_schema = "line_id long, feature_id long, block_id int, value double"
        self.cells = BatchAppendTable(
            spark, f"{folder}/cells", cell_schema, partition_by=["block_id"]
        )
        self.labels = BatchAppendTable(
            spark, f"{folder}/labels", "line_id long, label double"
        )
        quarantine_schema = "line_id long, file_name string, reason string, line string"
        self.quarantine = BatchAppendTable(
            spark, f"{folder}/quarantine", quarantine_schema
        )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of `line_id`, `file_name` and `line`."""
        parsed = parse_libsvm(lines).withColumn(
            "line", F.when(F.col("status") == MALFORMED, F.col("line"))
        )
        return start_foreach_batch(
            parsed, self._append, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all cells ingested so far."""
        return self.cells.read()

    def _append(self, parsed: DataFrame, batch_id: int) -> None:
        examples = parsed.where(F.col("status") == OK)
        cells = explode_to_cells(examples, "line_id").select(
            "*", feature_block_id(self.num_blocks)
        )
        self.cells.append(repartition_by_block(cells, self.num_blocks), batch_id)
        self.labels.append(examples, batch_id)
        self.quarantine.append(parsed.where(F.col("status") == MALFORMED), batch_id)
