"""DataFrame operators on sparse matrices and linear models. None of them runs Python on executors."""
