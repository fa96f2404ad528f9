"""Read and write reports as standard CSV with a header, for spreadsheets and plotting tools."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources.folders import write_output

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}

# Spark reads "" as null unless nullValue is overridden, so set it to a Unicode noncharacter.
_SENTINEL_CHAR = "\uffff"


def write_csv(report: DataFrame, folder: str, complete: bool = True) -> None:
    """Write one CSV file per partition, replacing any existing report and preserving whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    write_output(report, folder, "csv", complete, **_CSV_OPTIONS, **whitespace_options)


def read_csv(
    spark: SparkSession, folder: str, schema: str, quoted: bool = True
) -> DataFrame:
    """Read a CSV report. If ``quoted`` is false, double quotes are treated as literal characters."""
    quote_options = (
        {"multiLine": True, "nullValue": _SENTINEL_CHAR} if quoted else {"quote": ""}
    )
    return spark.read.csv(folder, schema, **_CSV_OPTIONS, **quote_options)
