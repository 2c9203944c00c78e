"""Plain-text inputs: a file or a directory of log or corpus files.

Spark's text source already reads the way a Hadoop job reads its input
directory: LF, CR and CR LF all end a line, blank lines stay, files whose name
starts with '_' or '.' are skipped and '.gz' files are decompressed.  The line
reader also drops a UTF-8 byte-order mark at the start of a file.  Invalid
UTF-8 bytes are replaced by U+FFFD, as a Java text decoder does.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row ``line STRING`` per line of every visible file under ``path``."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    return raw.select(F.make_valid_utf8(F.col("value")).alias("line"))


def read_patterns_file(spark: SparkSession, path: str) -> list[str]:
    """Patterns of a skip file, one Java regular expression per line.

    A skip file is a small side file, so its lines are brought to the driver
    and become literals of the plan.
    """
    text = spark.read.text(path, wholetext=True).collect()
    patterns: list[str] = []
    for row in text:
        # Lines end at LF, CR or CR LF only, as a Java line reader reads them.
        pieces = re.split("\r\n|\r|\n", row.value)
        if pieces and pieces[-1] == "":
            pieces.pop()
        patterns.extend(pieces)
    return patterns
