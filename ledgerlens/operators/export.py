"""The ledger as statement files: CSV lines numbered within each month and user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import positions
from ledgerlens.sources.statements import REQUIRED_COLUMNS


def plain_number(value: Column) -> Column:
    """A double as a decimal number without an exponent; reads back as the same double."""
    text = value.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.substring(whole, power + 2, F.length(whole)), F.lit("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(~text.contains("E"), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def csv_field(text: Column) -> Column:
    """``text`` in double quotes if it holds a comma, a double quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\n\\r]'), quoted).otherwise(text)


def statement_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows as lines of one statement per calendar month and user: (month, file_name, line_no, ledger_id, values).

    Line 1 is the header, without values; ledger rows follow by date, then id. Lines are
    numbered with ``positions``, so a user with very many rows is spread over many tasks.
    """
    values = F.struct("date", "category", "debit", "credit", "balance")
    rows = ledger.select(F.date_format("date", "yyyy-MM").alias("month"), "user_id", "date", "id", values.alias("values"))
    file_name = F.concat("month", F.lit("/"), "user_id", F.lit(".csv")).alias("file_name")
    numbered = positions(rows, ["month", "user_id"], ["date", "id"])
    lines = numbered.select("month", file_name, (F.col("pos") + 1).cast("int").alias("line_no"), F.col("id").alias("ledger_id"), "values")
    headers = rows.select("month", "user_id").distinct().select(
        "month", file_name, F.lit(1).alias("line_no"), F.lit(None).cast("bigint").alias("ledger_id"),
        F.lit(None).cast(rows.schema["values"].dataType).alias("values"))
    return lines.unionByName(headers)


def with_text(rows: DataFrame) -> DataFrame:
    """``statement_rows`` with the CSV ``line`` instead of its values."""
    line = F.concat_ws(",", F.date_format("values.date", "yyyy-MM-dd HH:mm:ss"), csv_field(F.col("values.category")),
                       *[F.coalesce(plain_number(F.col(f"values.{c}")), F.lit("")) for c in ("debit", "credit", "balance")])
    header = F.lit(",".join(REQUIRED_COLUMNS))
    return rows.select("month", "file_name", "line_no", "ledger_id", F.when(F.col("values").isNull(), header).otherwise(line).alias("line"))
