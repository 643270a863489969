"""Strict CSV parsing: validate every file and extract records from the valid ones.

Spark's CSV reader tolerates stray quotes, skips blank lines and can't reject an entire file. Loading by position
requires handling all three, or values shift into the wrong columns. Quoting follows RFC 4180, records end with LF
or CRLF, and header names are ignored.

A file's `verdict` is the first that applies of `unknown_kind`, `empty`, `bad_encoding`, `bad_quoting`, `bad_header`
(wrong field count for its kind), `bad_width` (a record's field count differs from the header's) and `loaded`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nichescope.functions.sql import any_of, is_one_of, literal, full_match
from nichescope.operators.dedup import find_duplicates
from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.schemas import (
    COMPETITOR_FIELDS,
    CONTENT_FIELDS,
    DAILY_FIELDS,
    FEED_FIELDS,
)
from nichescope.session import checkpointed

# Accepted column layouts for each kind of file. The first matches the raw table.
LAYOUTS = {
    "daily": [DAILY_FIELDS],
    "content": [CONTENT_FIELDS],
    "competitor": [COMPETITOR_FIELDS, FEED_FIELDS],
}

# Repetitions use possessive quantifiers, so matching takes linear time and the stack doesn't grow with file size.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?>{_QUOTED}|[^",\r\n]*+(?:\r(?!\n)[^",\r\n]*+)*+)'
_RECORD_END = r"(?:\r?\n|\z)"
_NEXT_RECORD = rf'\G((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++){_RECORD_END}'
_NEXT_FIELD = rf"\G({_FIELD}),"
_ALL_BUT_SEPARATORS = f"{_QUOTED}|[^,]++"


def _has_valid_quoting(column: str) -> str:
    return full_match(column, rf"{_FIELD}(?:(?:,|\r?\n){_FIELD})*+")


def _matches_any_layout(width_check: Callable[[int], str]) -> str:
    return any_of(
        f"kind = '{kind}' AND {width_check(len(fields))}"
        for kind in LAYOUTS
        for fields in LAYOUTS[kind]
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate the full file contents in `body`. Adds `verdict` and `text`, the body without its byte order mark."""

    def record_pattern(width: int) -> str:
        return f"{_FIELD}(?:,{_FIELD}){{{width - 1}}}+{_RECORD_END}"

    all_records_match = _matches_any_layout(
        lambda width: full_match("text", f"(?:{record_pattern(width)})++")
    )
    header_matches = _matches_any_layout(
        lambda width: full_match("text", f"{record_pattern(width)}(?s:.*+)")
    )
    verdict = f"""CASE WHEN {is_one_of("kind", LAYOUTS)} IS NOT TRUE THEN 'unknown_kind'
                       WHEN text = '' THEN 'empty'
                       WHEN NOT is_valid_utf8(text) THEN 'bad_encoding'
                       WHEN {all_records_match} THEN 'loaded'
                       WHEN NOT {_has_valid_quoting("text")} THEN 'bad_quoting'
                       WHEN {header_matches} THEN 'bad_width'
                       ELSE 'bad_header' END"""
    without_bom = files.selectExpr(
        "*", r"if(startswith(body, '\uFEFF'), substr(body, 2), body) AS text"
    )
    return without_bom.selectExpr("*", f"{verdict} AS verdict")


def _extract_records(column: str) -> str:
    return f"regexp_extract_all({column}, {literal(_NEXT_RECORD)})"


def parse_files(files: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Validate and parse the full file contents in `body`, in one pass.

    Each file produces one row with `record_no` 0, its `verdict` and the `digest` of its body. A valid file also
    produces one row per data record, with `fields` and a `record_no` starting at 1.
    """
    records = f"posexplode(if(verdict = 'loaded', {_extract_records('text')}, array(''))) AS (record_no, record)"
    validated_df = validate_files(files).selectExpr("*", "sha2(body, 256) AS digest")
    return _split_fields(
        validated_df.selectExpr("*", records), [*file_columns, "verdict", "digest"]
    )


def _split_fields(records: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Split records into `fields`, normalizing both competitor layouts to the same schema.

    An unquoted empty field becomes null, and a quoted one becomes an empty string.
    """
    raw_fields = f"""if(contains(record, '"'), regexp_extract_all(record || ',', {literal(_NEXT_FIELD)}),
                     split(record, ','))"""
    field_value = """CASE WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                    WHEN field <> '' THEN field END"""
    padded_fields = f"array_insert(fields, {COMPETITOR_FIELDS.index('has_footage') + 1}, CAST(NULL AS STRING))"
    return records.selectExpr(
        "*", f"transform({raw_fields}, field -> {field_value}) AS fields"
    ).selectExpr(
        *file_columns,
        "CAST(record_no AS BIGINT) AS record_no",
        f"if(size(fields) = {len(FEED_FIELDS)}, {padded_fields}, fields) AS fields",
    )


def assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign a record number to each line of files that are too large for one task.

    Input lines are split on LF and have `path`, `file_size`, `block` and `line_no`. A line break ends a record only
    after an even number of quotes, so each block counts its own quotes and record starts, then offsets them by the
    running totals of earlier blocks. Adds `record_no` (0 for the header) and the `starts_quoted` and `ends_quoted`
    flags, and strips the trailing CR from lines that end a record with CRLF.
    """
    block_window = "OVER (PARTITION BY path, block ORDER BY line_no)"
    file_window = "OVER (PARTITION BY path ORDER BY block)"
    line_stats = checkpointed(
        lines.selectExpr(
            "*", """octet_length(line) - octet_length(replace(line, '"')) AS quotes"""
        )
        .selectExpr("*", f"(sum(quotes) {block_window} - quotes) % 2 = 1 AS odd")
        .selectExpr(
            "*",
            f"count_if(odd) {block_window} AS odd_lines",
            f"count_if(NOT odd) {block_window} AS even_lines",
        )
    )
    block_totals = aggregate(
        line_stats,
        ["path", "file_size", "block"],
        quotes="sum(quotes)",
        odd="count_if(odd)",
        even="count_if(NOT odd)",
        bytes="sum(octet_length(line) + 1)",
        last_line="max(line_no)",
    )
    # Without a trailing LF, the byte count is `file_size` + 1, or `file_size` - 2 if the reader dropped a 3-byte BOM.
    no_trailing_lf = f"lead(block) {file_window} IS NULL AND sum(bytes) {file_window} - file_size IN (1, -2)"
    block_offsets = (
        block_totals.selectExpr(
            "*", f"(sum(quotes) {file_window} - quotes) % 2 = 1 AS flipped"
        )
        .selectExpr(
            "*",
            "if(flipped, odd, even) AS starts",
            f"if({no_trailing_lf}, last_line, -1) AS unended_line",
        )
        .selectExpr(
            "path",
            "block",
            "flipped",
            "unended_line",
            f"sum(starts) {file_window} - starts AS earlier_starts",
        )
    )
    numbered_lines = line_stats.join(block_offsets, ["path", "block"]).selectExpr(
        "*",
        "earlier_starts + if(flipped, odd_lines, even_lines) - 1 AS record_no",
        "odd <> flipped AS starts_quoted",
        "(odd <> flipped) <> (quotes % 2 = 1) AS ends_quoted",
    )
    ends_with_crlf = (
        r"endswith(line, '\r') AND NOT ends_quoted AND line_no <> unended_line"
    )
    line_expr = f"if({ends_with_crlf}, left(line, length(line) - 1), line) AS line"
    return numbered_lines.selectExpr(
        *lines.drop("line").columns,
        line_expr,
        "record_no",
        "starts_quoted",
        "ends_quoted",
    )


def validate_lines(numbered_lines: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Compute each file's `verdict` and `digest` from the output of `assign_record_numbers`.

    Each line is validated independently with its quotes balanced, so a stray quote never causes an entire file to
    be concatenated into one record.
    """
    balanced_line = (
        """concat(if(starts_quoted, '"', ''), line, if(ends_quoted, '"', ''))"""
    )
    records = aggregate(
        numbered_lines.selectExpr("*", f"{balanced_line} AS closed"),
        [*file_columns, "record_no"],
        encoded="bool_and(is_valid_utf8(line))",
        quoted=f"bool_and({_has_valid_quoting('closed')}) AND bool_or(NOT ends_quoted)",
        width=f"1 + sum(length(regexp_replace(closed, {literal(_ALL_BUT_SEPARATORS)}, '')))",
        digest="sum(CAST(xxhash64(record_no, line) AS DECIMAL(20, 0)))",
    )
    header_matches = _matches_any_layout(
        lambda width: f"min_by(width, record_no) = {width}"
    )
    verdict = f"""CASE WHEN {is_one_of("kind", LAYOUTS)} IS NOT TRUE THEN 'unknown_kind'
                       WHEN NOT bool_and(encoded) THEN 'bad_encoding'
                       WHEN NOT bool_and(quoted) THEN 'bad_quoting'
                       WHEN NOT {header_matches} THEN 'bad_header'
                       WHEN min(width) < max(width) THEN 'bad_width'
                       ELSE 'loaded' END"""
    return aggregate(
        records, file_columns, verdict=verdict, digest="string(sum(digest))"
    )


def assemble_records(
    numbered_lines: DataFrame, verdicts: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Build valid files' data records from `assign_record_numbers` output. Only multiline records are regrouped."""
    valid_lines = lookup_join(
        numbered_lines,
        verdicts.filter("verdict = 'loaded'").select("path"),
        ["path"],
        "left_semi",
    )
    record_key = [*file_columns, "record_no"]
    concatenated_lines = (
        r"array_join(sort_array(collect_list(struct(block, line_no, line))).line, '\n')"
    )
    records = union_by_name(
        [
            valid_lines.filter("NOT (starts_quoted OR ends_quoted)").selectExpr(
                *record_key, "line AS record"
            ),
            aggregate(
                valid_lines.filter("starts_quoted OR ends_quoted"),
                record_key,
                record=concatenated_lines,
            ),
        ]
    )
    return _split_fields(records.filter("record_no > 0"), file_columns)


def csv_load_audit(files: DataFrame) -> DataFrame:
    """Return each file's `verdict`, `record_count` and, for duplicates, the original file's id as `copy_of`.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    summaries = validate_files(files).selectExpr(
        "file_id",
        "verdict",
        f"CASE WHEN verdict = 'loaded' THEN size({_extract_records('text')}) - 1L END AS record_count",
        "sha2(concat(to_json(struct(kind, subject_id)), body), 256) AS digest",
    )
    summaries = checkpointed(summaries)
    duplicates = find_duplicates(summaries, ["digest"], "file_id", "copy_of")
    return summaries.drop("digest").join(duplicates.drop("digest"), "file_id", "left")
