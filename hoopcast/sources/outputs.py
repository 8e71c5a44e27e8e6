"""Read and write batch job outputs: predictions, request lists, reports and the history.

Each output is a result (see ``sources.results``) with a fixed name in the output folder. A rerun
overwrites it entirely and never appends to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.runtime import rebind_to_session, clone_session
from hoopcast.schemas import REQUEST_FIELDS, Field
from hoopcast.sources import filesystem
from hoopcast.sources.csv_inputs import InputKind, read_files
from hoopcast.sources.results import (
    Destination,
    committing,
    has_result,
    publish,
    read_result,
)

PREDICTION_FOLDER = "predictions"
PREDICTION_FILE = "predict.csv"
PREDICTION_OUTPUTS = (PREDICTION_FILE, PREDICTION_FOLDER)

# Write ids exactly as received: escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each task keeps one writer open per season up to this limit, then falls back to sorting the rest.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}

_PREDICTIONS_INPUT_KIND = InputKind(
    "predictions", (*REQUEST_FIELDS, Field("pred", "string", "Pred"))
)


def write_predictions(
    predictions: DataFrame, destination: Destination, single_file: bool = False
) -> str:
    """Write predictions as CSV with the header ``ID,Pred`` and return the output path.

    The output is the ``predictions`` folder, or ``predict.csv`` if ``single_file`` is set. Existing
    output in either layout is replaced.
    """
    output_df = predictions.selectExpr("matchup_id AS ID", "pred AS Pred")
    with committing(predictions.sparkSession, destination) as txn:
        txn.withdraw(*PREDICTION_OUTPUTS)
        if single_file:
            return txn.write_file(output_df, PREDICTION_FILE, "csv", **CSV_OPTIONS)
        return txn.write(output_df, PREDICTION_FOLDER, "csv", **CSV_OPTIONS)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``matchup_id`` and ``pred`` from the output of ``write_predictions``, in either layout."""
    for path in (f"{folder}/{name}" for name in PREDICTION_OUTPUTS):
        if has_result(spark, path):
            df = read_files(spark, filesystem.literal(path), _PREDICTIONS_INPUT_KIND)
            return df.selectExpr("matchup_id", "double(pred) AS pred")
    raise FileNotFoundError(f"no finished predictions lie in {folder}")


def write_requests(matchups: DataFrame, destination: Destination) -> str:
    """Write ``possible_matchups`` as a CSV request list and return the output path."""
    ids_df = matchups.selectExpr("matchup_id AS ID")
    return publish(ids_df, destination, "possible_matchups", "csv", **CSV_OPTIONS)


def write_report(df: DataFrame, destination: Destination, name: str) -> str:
    """Write ``reports/<name>`` as Parquet and return the output path."""
    return publish(df, destination, f"reports/{name}")


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report written by ``write_report``."""
    return read_result(spark, f"{folder}/reports/{name}")


def write_history(history: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/history``, partitioned by season, and return the table as read back."""
    output_df = rebind_to_session(
        history, clone_session(history.sparkSession, _CONCURRENT_WRITER_SETTINGS)
    )
    path = publish(
        output_df, folder, "history", partitionBy="season", **_SMALL_ROW_GROUP_OPTIONS
    )
    return read_result(history.sparkSession, path, history.schema).selectExpr(
        history.columns
    )
