"""Queries that reshape the data, partition it into feature blocks and profile it."""

from pyspark.sql import DataFrame, SparkSession

from lariat.operators import blocks, matrix, profiles
from lariat.plans.sql import LIVE_CTE, MATRIX_CTE
from lariat.sources import libsvm
from lariat.sources.tables import Tables
from lariat.workspace import new_folder

TO_EXAMPLES_SQL = f"""
WITH {MATRIX_CTE},
vectors AS (SELECT row_id, list(struct_pack(feature_id, value) ORDER BY feature_id) AS vector FROM cells GROUP BY ALL)
SELECT row_id, label, coalesce(vector, []) AS features FROM examples LEFT JOIN vectors USING (row_id)"""


def to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the training matrix to labeled sparse rows, including examples without features."""
    return matrix.to_examples(Tables(spark, data_dir).matrix()).select(
        "row_id", "label", "features"
    )


TO_ENTRIES_SQL = f"WITH {LIVE_CTE} SELECT * FROM live_cells"


def to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the live examples into matrix cells."""
    return matrix.explode_to_cells(Tables(spark, data_dir).live_examples())


EXTRACT_LABELS_SQL = f"""
WITH {LIVE_CTE}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index, label FROM live WHERE label IS NOT NULL"""


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label vector from the live examples, with each label's row index."""
    return matrix.extract_labels(Tables(spark, data_dir).labeled_examples())


TRANSPOSE_SQL = f"""
WITH {MATRIX_CTE}, positions AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index FROM examples)
SELECT feature_id, row_number() OVER (PARTITION BY feature_id ORDER BY row_index) - 1 AS slot, row_index, value
FROM cells JOIN positions USING (row_id)"""


def transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the training matrix into one sparse vector per feature, returning one row per element."""
    return matrix.transpose(Tables(spark, data_dir).matrix())


FEATURE_SQ_NORMS_SQL = f"""
WITH {MATRIX_CTE} SELECT feature_id, count(*) AS n_cells, sum(value * value) AS sq_norm FROM cells GROUP BY ALL"""


def feature_sq_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's cell count and squared norm, which scales its coordinate descent steps."""
    return matrix.feature_sq_norms(Tables(spark, data_dir).matrix())


def write_libsvm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the training matrix to a directory of LIBSVM files and return the line written for each example."""
    return libsvm.write_libsvm(
        Tables(spark, data_dir).matrix(), output or new_folder(spark, "libsvm")
    )


ASSIGN_BLOCKS_SQL = f"""
WITH {MATRIX_CTE}, blocks AS (SELECT greatest(4, ceil(n / 100000))::BIGINT AS k FROM sizes),
features AS (
    SELECT feature_id, ((feature_id % k + k) % k)::INT AS block_id, count(*) AS n_cells
    FROM cells, blocks GROUP BY ALL)
SELECT feature_id, block_id, row_number() OVER (PARTITION BY block_id ORDER BY feature_id) - 1 AS slot, n_cells
FROM features"""


def assign_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training matrix partitioned by feature block and return each feature's block and slot."""
    training_matrix = Tables(spark, data_dir).matrix()
    return blocks.assign_blocks(
        training_matrix,
        blocks.default_block_count(training_matrix),
        output or new_folder(spark, "blocks"),
    )


def balance_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training matrix as 16 load-balanced blocks and return each feature's block."""
    return blocks.balance_blocks(
        Tables(spark, data_dir).matrix(), 16, output or new_folder(spark, "blocks")
    )


BLOCK_LOAD_REPORT_SQL = f"""
WITH {MATRIX_CTE}, counts AS (SELECT unnest([4, 16, 64]) AS num_blocks),
blocks AS (SELECT num_blocks, unnest(range(num_blocks))::INT AS block_id FROM counts),
placed AS (SELECT *, (feature_id % num_blocks + num_blocks) % num_blocks AS block_id FROM cells, counts)
SELECT num_blocks, block_id, count(DISTINCT feature_id) AS n_features, count(feature_id) AS n_cells,
    count(DISTINCT row_id) AS n_rows
FROM blocks LEFT JOIN placed USING (num_blocks, block_id) GROUP BY ALL"""


def block_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features, cells and examples per block to show data skew with 4, 16 and 64 blocks."""
    return blocks.block_load_report(Tables(spark, data_dir).matrix(), [4, 16, 64])


DATASET_SHAPE_SQL = f"""
WITH {MATRIX_CTE},
shape AS (
    SELECT (SELECT n FROM sizes) AS n_examples, count(*) AS n_cells, count(DISTINCT feature_id) AS n_observed,
        coalesce(max(feature_id) + 1, 0) AS num_features
    FROM cells),
runs AS (SELECT run_id, coalesce(local_fraction, 1) AS fraction, coalesce(num_blocks, 1) AS k FROM run_requests)
SELECT run_id, shape.*,
    if(k >= 1 AND isfinite(fraction), TRY_CAST(greatest(1, floor(fraction * num_features / k)) AS BIGINT), NULL)
        AS local_steps
FROM runs, shape"""


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix dimensions and the local steps per block per round for each requested run."""
    tables = Tables(spark, data_dir)
    return blocks.dataset_shape(tables.matrix(), tables.read("run_requests"))


def approx_frequent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which features account for at least 0.2% of the raw cells and would cause block skew."""
    frequent = profiles.frequent_features(
        Tables(spark, data_dir).read("matrix_cells"), min_share=0.002
    )
    return frequent.withColumnRenamed("n_rows", "approx_rows")
