"""Corpus-wide passage deduplication using hashes of sliding windows of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    md5,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from twinframe.llm.columns import join_findings, document_key, let, with_struct_fields
from twinframe.operators.keyed import lookup
from twinframe.storage import save_step

_SPANS_TYPE = "ARRAY<STRUCT<first_line INT, last_line INT>>"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from `text` every run of `window_size` lines that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls last), then by line number. Lines are trimmed before
    comparison. Blank lines are excluded from windows and are removed only when they fall inside a
    removed span. The first occurrence of every line is always kept.

    Adds `n_lines` (before removal), `n_removed` and `removed`, the merged spans as zero-based
    `first_line` and `last_line`. Null text stays null and has no lines, and a text shorter than one
    window is never changed. Rows with the same id and text are treated as one document and get the
    same result.

    Only digests are shuffled to find duplicates, and frequent windows are aggregated map-side. Most
    unchanged texts are not shuffled.
    """
    if window_size < 1:
        raise ValueError("A window has at least one line")
    windows = save_step(_hash_line_windows(docs, window_size))
    location_expr = "struct(key, position)"
    duplicate_digests = (
        windows.groupBy("digest")
        .agg(expr(f"min({location_expr}) AS first_place"), count("*").alias("n_places"))
        .filter("n_places > 1")
    )
    duplicate_windows = lookup(windows, duplicate_digests, ["digest"]).filter(
        f"{location_expr} <> first_place"
    )
    with_spans = join_findings(
        docs,
        document_key(),
        save_step(_merge_spans(duplicate_windows, window_size)),
        sparse=True,
    )
    spans = coalesce("removed", array().cast(_SPANS_TYPE))
    return with_struct_fields(
        with_spans, let(split("text", "\n"), lambda lines: _remove_spans(spans, lines))
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window: its `position` among non-blank lines, line range and `digest`."""
    trimmed = transform(
        split("text", "\n"),
        lambda line, line_no: struct(
            line_no.alias("no"), btrim(line, lit(" \t\r")).alias("line")
        ),
    )
    hashed_lines = transform(
        F.filter(trimmed, lambda entry: entry.line != ""),
        lambda entry: struct(entry.no.alias("no"), md5(entry.line).alias("digest")),
    )
    digest_expr = (
        f"unhex(md5(array_join(slice(lines, i + 1, {window_size}).digest, '')))"
    )
    return docs.select(
        document_key().alias("key"), hashed_lines.alias("lines")
    ).selectExpr(
        "key",
        f"""inline(transform(
                slice(lines, 1, greatest(size(lines) - {window_size} + 1, 0)),
                (line, i) -> struct(
                    i AS position,
                    line.no AS first_line,
                    lines[i + {window_size} - 1].no AS last_line,
                    {digest_expr} AS digest)))""",
    )


def _merge_spans(duplicate_windows: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate windows into line spans."""
    sorted_windows = sort_array(
        collect_set(struct("position", "first_line", "last_line"))
    )
    is_span_start = f"(w, i) -> coalesce(w.position - get(covered, i - 1).position > {window_size}, true)"
    is_span_end = f"(w, i) -> coalesce(get(covered, i + 1).position - w.position > {window_size}, true)"
    return (
        duplicate_windows.groupBy("key")
        .agg(sorted_windows.alias("covered"))
        .selectExpr(
            "key",
            f"""zip_with(
                    filter(covered, {is_span_start}),
                    filter(covered, {is_span_end}),
                    (a, z) -> struct(a.first_line AS first_line, z.last_line AS last_line)
                ) AS removed""",
        )
    )


def _remove_spans(spans: Column, lines: Column) -> Column:
    n_lines = coalesce(array_size(lines), lit(0))
    starts = array_prepend(transform(spans, lambda span: span.last_line + 1), 0)
    ends = array_append(spans.first_line, n_lines)
    retained_segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span.last_line - span.first_line + 1
    )
    return struct(
        array_join(flatten(retained_segments), "\n").alias("text"),
        n_lines.alias("n_lines"),
        n_removed.alias("n_removed"),
        spans.alias("removed"),
    )
