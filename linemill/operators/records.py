"""Parse text lines into typed records and quarantine malformed lines.

A line is *good* if it yields records, *bad* if it is malformed, and *skipped* if it is empty.
A bad line is rejected in full, with a reason, and contributes no records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.dates import parse_day
from linemill.functions.numbers import parse_int
from linemill.functions.text import words
from linemill.plans.materialize import materialize_with_metrics

RECORD_ID_COL = "record_id"

ODD_TOKEN_COUNT = "odd_tokens"
BAD_INTEGER = "bad_integer"
WRONG_TOKEN_COUNT = "wrong_token_count"
BAD_DATE = "bad_date"


@dataclass(frozen=True)
class ParsedLines:
    """The lazily evaluated result of parsing a batch or stream of lines.

    `records` is an array of structs that is null for skipped lines; `reason` is null unless the line
    is malformed. Both are expressions over `frame`. `columns` lists the original input columns.
    """

    frame: DataFrame
    columns: list[str]
    records: Column
    reason: Column

    def accepted(self) -> DataFrame:
        """Return one row per valid record: the input columns except `line`, then the record fields."""
        passthrough_cols = [name for name in self.columns if name != "line"]
        return self.frame.select(
            *passthrough_cols, F.inline(F.when(self.reason.isNull(), self.records))
        )

    def rejected(self) -> DataFrame:
        """Return the malformed lines unchanged, each with its rejection `reason`."""
        # The generator blocks predicate pushdown. Spark would push a plain filter below the parsing
        # projections and re-evaluate them at every reference, in some cases once per token.
        reason = F.explode(F.array(self.reason)).alias("reason")
        return self.frame.select(*self.columns, reason).where(
            F.col("reason").isNotNull()
        )

    def sift(
        self,
        keep: Sequence[str] = (),
        group_by: Sequence[str] = (),
        aggregates: Sequence[Column] = (),
    ) -> tuple[DataFrame, DataFrame, dict[str, int]]:
        """Return the valid records, the rejected lines, and counts of good, skipped and bad lines.

        The input is scanned and parsed once, and the result is materialised as a compact typed
        table. Records include a unique `RECORD_ID_COL` and the input columns listed in `keep`. If
        `aggregates` is given, only the per-group aggregates are materialised and returned in place
        of the records.
        """
        is_bad = F.col("reason").isNotNull()
        has_content = F.col("_written")
        lines = self.frame.select(
            *self.columns,
            self.reason.alias("reason"),
            self.records.isNotNull().alias("_written"),
            self.records.alias("_records"),
        )
        input_cols = [
            F.col(c) if c in keep else F.when(is_bad, F.col(c)).alias(c)
            for c in self.columns
        ]
        records = F.posexplode_outer(F.when(~is_bad, F.col("_records"))).alias(
            "_index", "_record"
        )
        line_cols = [*self.columns, "reason", "_written"]
        # Count only the first exploded row of each line, so that every line is counted once.
        rows = lines.select(*input_cols, "reason", "_written", records).select(
            *line_cols,
            "_record.*",
            F.when(F.col("_index") > 0, 0).otherwise(1).alias("_lines"),
        )
        if aggregates:
            grouped = rows.groupBy(*line_cols, *group_by)
            rows = grouped.agg(*aggregates, F.sum("_lines").alias("_lines"))
        else:
            rows = rows.withColumn(RECORD_ID_COL, F.monotonically_increasing_id())

        def count_lines_if(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("_lines"))), F.lit(0))

        materialized, counts = materialize_with_metrics(
            rows,
            as_table=True,
            good_lines=count_lines_if(~is_bad & has_content),
            skipped_lines=count_lines_if(~is_bad & ~has_content),
            bad_lines=count_lines_if(is_bad),
        )
        cols_to_drop = [name for name in [*line_cols, "_lines"] if name not in keep]
        accepted = materialized.where(~is_bad & has_content).drop(*cols_to_drop)
        return (
            accepted,
            materialized.where(is_bad).select(*self.columns, "reason"),
            counts,
        )


def parse_scores(lines: DataFrame) -> ParsedLines:
    """Parse `name score [name score ...]` lines into one `(pair_no, name, score)` record per pair."""

    def parse_pair(pair_no: Column) -> Column:
        return F.struct(
            pair_no.alias("pair_no"),
            _token(2 * pair_no - 2).alias("name"),
            parse_int(_token(2 * pair_no - 1)).alias("score"),
        )

    num_tokens = _token_count()
    # `transform` does not support codegen, so use a fast path for the common single-pair line.
    pairs = F.when(num_tokens == 2, F.array(parse_pair(F.lit(1)))).when(
        num_tokens > 2,
        F.transform(F.sequence(F.lit(1), F.shiftright(num_tokens, 1)), parse_pair),
    )
    df = _with_tokens(lines).withColumn("_pairs", pairs)
    reason = F.when(num_tokens % 2 == 1, ODD_TOKEN_COUNT).when(
        _contains_null("_pairs.score"), BAD_INTEGER
    )
    return ParsedLines(df, lines.columns, F.col("_pairs"), reason)


def parse_integers(lines: DataFrame) -> ParsedLines:
    """Parse each line as a single integer `value`. Lines are not trimmed, so `" 5"` is rejected."""
    df = lines.withColumn("_value", parse_int("line"))
    has_content = F.col("line") != ""
    reason = F.when(has_content & F.col("_value").isNull(), BAD_INTEGER)
    return ParsedLines(
        df, lines.columns, _record(has_content, value=F.col("_value")), reason
    )


def parse_first_pairs(lines: DataFrame) -> ParsedLines:
    """Parse the first two tokens of each line as the integers `(first, second)`.

    `second` defaults to 0 if missing, and any further tokens are ignored.
    """
    first, second = F.col("_first"), F.col("_second")
    df = _with_tokens(lines).withColumns(
        {
            "_first": parse_int(_token(0)),
            "_second": parse_int(F.coalesce(_token(1), F.lit("0"))),
        }
    )
    has_content = _token_count() > 0
    reason = F.when(has_content & (first.isNull() | second.isNull()), BAD_INTEGER)
    return ParsedLines(
        df, lines.columns, _record(has_content, first=first, second=second), reason
    )


def parse_last_pairs(lines: DataFrame) -> ParsedLines:
    """Parse lines consisting only of integer pairs, keeping the last pair as `(first, second)`."""
    num_tokens = _token_count()
    single_pair = F.array(parse_int(_token(0)), parse_int(_token(1)))
    numbers = F.when(num_tokens == 2, single_pair).otherwise(
        F.transform("_tokens", parse_int)
    )
    df = _with_tokens(lines).withColumn("_tokens", numbers)
    reason = F.when(num_tokens % 2 == 1, ODD_TOKEN_COUNT).when(
        _contains_null("_tokens"), BAD_INTEGER
    )
    record = _record(
        num_tokens > 0, first=_token(num_tokens - 2), second=_token(num_tokens - 1)
    )
    return ParsedLines(df, lines.columns, record, reason)


def parse_visits(lines: DataFrame) -> ParsedLines:
    """Parse lines of exactly two tokens, `date address`, into `(day, address)` records."""
    df = _with_tokens(lines).withColumn("_day", parse_day(_token(0)))
    has_content = _token_count() > 0
    reason = F.when(has_content & (_token_count() != 2), WRONG_TOKEN_COUNT).when(
        has_content & F.col("_day").isNull(), BAD_DATE
    )
    record = _record(has_content, day=F.col("_day"), address=_token(1))
    return ParsedLines(df, lines.columns, record, reason)


def _with_tokens(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_tokens", words("line"))


def _token(index: Column | int) -> Column:
    return F.get("_tokens", index)


def _token_count() -> Column:
    return F.array_size("_tokens")


def _contains_null(array_col: str) -> Column:
    """Check for a null element by sorting nulls first. Unlike `exists`, this supports codegen."""
    return (F.array_size(array_col) > 0) & F.get(F.sort_array(array_col), 0).isNull()


def _record(condition: Column, **fields: Column) -> Column:
    """Return an array with a single struct of `fields` if `condition` is true, otherwise null."""
    return F.when(
        condition, F.array(F.struct(*(col.alias(name) for name, col in fields.items())))
    )
