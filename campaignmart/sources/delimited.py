"""Read and write UTF-8 CSV files, preserving arbitrary text across a round trip."""

import posixpath
import re
from collections.abc import Sequence
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from campaignmart.errors import DataError
from campaignmart.sources.files import FileSystemClient, address_of
from campaignmart.sources.store import Transaction

# Columns added on read: the raw text of a malformed record, and each record's source file.
RAW_RECORD = "raw_record"
SOURCE_FILE = "source_file"

TIME_FORMAT = "dd-MMM-yyyy HH:mm:ss"

# Quoted line breaks make a file unsplittable, so limit each file to what a single task should read.
MAX_RECORDS_PER_FILE = 2_000_000
MAX_FILE_BYTES = 256 << 20

# Spark's defaults trim spaces and escape with backslashes, both of which alter text.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}

# The writer also quotes a line that starts with the comment character, so set that to the quote character. Unquoted
# files have no line breaks inside values, so using a carriage return as the quote character disables quoting.
_QUOTED = {"comment": '"'}
_UNQUOTED = {"quote": "\r", "escape": "\r", "comment": "\r"}


def export_delimited(
    df: DataFrame, target: str, quoted: bool = True, single_file: bool = False
) -> None:
    """Export a DataFrame as a directory of CSV part files or a single file, each with an upper-case header.

    Nulls and empty strings become empty fields. Values with a comma, quote or line break are quoted, with
    embedded quotes doubled. If ``quoted`` is false, values are written verbatim, and the caller must filter out
    those with a comma or line break. In a directory export, no part file exceeds ``MAX_FILE_BYTES`` unless a single
    record does; measuring record sizes takes an extra pass over the data.

    The output is staged and renamed to ``target`` only once complete. An existing export is kept in the same
    directory under a hidden name. A single file is also written in parts, then concatenated under one header.
    """
    options = _DIALECT | (_QUOTED if quoted else _UNQUOTED)
    df = df.toDF(*(name.upper() for name in df.columns))
    writer = df.write.options(**options, header=not single_file, lineSep="\n")

    parent, name = posixpath.split(target)
    fs = FileSystemClient(df.sparkSession, parent)
    if fs.is_file(parent):
        raise NotADirectoryError(f"Cannot export into {parent}, which is a file")
    staging_dir = fs.new_folder(parent, "_incomplete-")
    try:
        writer.option(
            "maxRecordsPerFile",
            MAX_RECORDS_PER_FILE if single_file else _max_records_per_file(df),
        ).csv(staging_dir)
        if single_file:
            part_paths = [f"{staging_dir}/{part}" for part in fs.names(staging_dir)]
            fs.join_parts(
                f"{staging_dir}/joined",
                f"{','.join(df.columns)}\n".encode(),
                part_paths,
            )
        if fs.exists(target):
            fs.rename(target, f"{parent}/_{name}.superseded-{uuid4().hex}")
        fs.rename(f"{staging_dir}/joined" if single_file else staging_dir, target)
    finally:
        fs.remove_if_own(staging_dir)


def read_delimited(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files with an explicit schema, adding ``raw_record`` and ``source_file`` columns.

    Empty fields are read as null. ``raw_record`` is populated only for records with the wrong number of fields or a
    value of the wrong type. Spark validates only the columns it has to parse, so materialize all columns before
    selecting a subset, as :func:`materialize_delimited` does.

    Each file's line ending (LF or CRLF) is detected from its header. In a CRLF file, a quoted line ending is read as
    LF; in an LF file, a carriage return is treated as data. Blank lines are skipped. An unterminated quote produces
    one malformed record containing all the lines it spans.
    """
    reader = spark.read.schema(
        StructType([*schema]).add(RAW_RECORD, StringType())
    ).options(
        **_DIALECT,
        header=True,
        multiLine=True,
        charToEscapeQuoteEscaping='"',
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return reader.csv(list(paths)).withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def materialize_delimited(
    txn: Transaction, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Materialize :func:`read_delimited` output for a transaction's writes. Raise DataError on a header mismatch."""
    try:
        return txn.materialize(read_delimited(txn.store.spark, paths, schema))
    except Py4JJavaError as error:
        if match := re.search(r"CSV header.*?CSV file: (\S+)", str(error), re.DOTALL):
            raise DataError(
                f"The header of {address_of(match[1])} differs from the layout"
            ) from error
        raise


def _max_records_per_file(df: DataFrame) -> int:
    """Return a record limit that keeps a file within ``MAX_FILE_BYTES`` even if it gets all the largest records."""
    record_text = F.concat_ws(
        "", *(F.col(f"`{name}`").cast("string") for name in df.columns)
    )
    # Embedded quotes are doubled, and each field may add two enclosing quotes and a delimiter.
    record_bytes = F.octet_length(
        F.replace(record_text, F.lit('"'), F.lit('""'))
    ) + 3 * len(df.columns)
    size_buckets = df.groupBy(F.ceil(F.log2(record_bytes))).count().collect()
    num_records = 0
    remaining_bytes = MAX_FILE_BYTES - len(f"{','.join(df.columns)}\n".encode())
    for log2_size, count in sorted(size_buckets, reverse=True):
        if count << log2_size > remaining_bytes:
            return min(
                max(num_records + (remaining_bytes >> log2_size), 1),
                MAX_RECORDS_PER_FILE,
            )
        num_records = num_records + count
        remaining_bytes = remaining_bytes - (count << log2_size)
    return MAX_RECORDS_PER_FILE
