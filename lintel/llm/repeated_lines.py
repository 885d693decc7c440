"""Deduplicate runs of lines across a corpus using only built-in Spark functions.

Matches are found by winnowing; see Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms
for Document Fingerprinting" (2003). A *window* is the shortest run starting at a given line that
is long enough to count as a duplicate. Its fingerprint is its minimum line hash. Identical windows
select the same fingerprint, so no duplicates are missed. Lines shared by many documents are
treated as boilerplate regardless of length, and are detected by document frequency.

Duplicates are never compared pairwise. Each is compared only with the first occurrence, found by
aggregation, so even a footer on a third of all pages does not cause a join explosion.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lintel.functions.reuse import with_value
from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.sources.scratch import materialized

# "version" is a hash of the text, which distinguishes documents that share an id.
_DOCUMENT_KEY_COLUMNS = ("doc_id", "version")
_CONTENT_HASH_COLUMNS = ("hash", "check")


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_bytes: int = 100,
    min_documents: int = 10,
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence of each.

    A run qualifies if it has at least ``min_lines`` lines or ``min_bytes`` bytes. A shorter run,
    even a single line, also qualifies if one of its lines appears in at least ``min_documents``
    documents across the corpus.

    Returns ``documents`` (doc_id, text) with the deduplicated ``text`` and the zero-based numbers
    of the deleted lines in ``removed_lines``. Comparison ignores leading and trailing whitespace
    and blank lines. Blank lines are removed only when they fall inside a removed run.

    Occurrences are ordered by doc_id (nulls first), then text hash, then line number. Rows with
    the same id and text count as one document and get the same result. Null texts, empty texts
    and texts without duplicates are unchanged.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    doc_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    hashed_docs = documents.select(
        *(expr.alias(name) for name, expr in doc_keys.items()),
        with_value(
            _hash_lines(col("text")), lambda lines: _winnow(lines, min_lines, min_bytes)
        ).alias("lines"),
    )
    with materialized(hashed_docs, "line-hashes") as hashed_docs:
        candidate_spans = _extend_anchors(
            _find_anchored_documents(hashed_docs, min_documents), min_lines
        )
        duplicate_lines = broadcast_if_small(
            _find_duplicate_lines(candidate_spans), 4 * size("removed_lines")
        )

    removed_lines = col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        retained_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(
            transform(retained_line_numbers, lambda line_number: lines[line_number]),
            "\n",
        )

    deduplicated_text = with_value(split("text", "\n"), rebuild_text)
    return join_lookup(documents, duplicate_lines, doc_keys).withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": coalesce(removed_lines, array()),
        }
    )


def _hash_lines(text: Column) -> Column:
    """Return the line number, byte size and two independent hashes of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            octet_length(line).alias("size"),
            xxhash64(line).alias("hash"),
            crc32(line.cast("binary")).alias("check"),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r\f\v")))
    return F.filter(transform(trimmed, hash_line), lambda line: line["size"] > 0)


def _winnow(lines: Column, min_lines: int, min_bytes: int) -> Column:
    """Add the ``width`` and fingerprint position (``selects``) of the window starting at each line.

    Both are null when too little text remains to form a window.
    """

    def window_width(start: Column) -> Column:
        total_bytes, widths = lit(0), []
        for num_lines in range(1, min_lines):
            total_bytes = total_bytes + get(lines, start + (num_lines - 1))["size"]
            widths.append(when(total_bytes >= min_bytes, num_lines))
        return coalesce(*widths, when(start + min_lines <= size(lines), min_lines))

    def add_window_fields(line: Column, start: Column) -> Column:
        hashes = F.slice(lines, start + 1, window_width(start))["hash"]
        min_hash_position = (
            start + array_position(hashes, array_min(hashes)) - 1
        ).cast("int")
        line_fields = [line[name].alias(name) for name in ("number", "hash", "check")]
        return struct(
            *line_fields,
            window_width(start).alias("width"),
            min_hash_position.alias("selects"),
        )

    return transform(lines, add_window_fields)


def _shared_fingerprints(hashed_docs: DataFrame) -> DataFrame:
    """Return the document key and position (``place``) of fingerprints that occur repeatedly."""
    lines = col("lines")
    fingerprints = transform(
        array_distinct(array_compact(lines["selects"])),
        lambda position: struct(
            position.alias("place"), lines[position]["hash"].alias("fingerprint")
        ),
    )
    positions = hashed_docs.select(*_DOCUMENT_KEY_COLUMNS, inline(fingerprints))
    duplicates = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    return join_lookup(
        positions, broadcast_if_small(duplicates), "fingerprint", "inner"
    ).drop("fingerprint")


def _common_lines(hashed_docs: DataFrame, min_documents: int) -> DataFrame:
    """Find short lines that appear in at least ``min_documents`` documents.

    Returns the document key and position (``common_place``) of each occurrence.
    """
    short_lines = (
        hashed_docs.select(
            *_DOCUMENT_KEY_COLUMNS, posexplode("lines").alias("common_place", "line")
        )
        .filter(~col("line.width").eqNullSafe(1))
        .select(*_DOCUMENT_KEY_COLUMNS, "common_place", "line.hash", "line.check")
    )
    content_keys = {name: col(name) for name in _CONTENT_HASH_COLUMNS}
    doc_counts = (
        short_lines.drop("common_place").distinct().groupBy(*content_keys).count()
    )
    common_hashes = doc_counts.filter(col("count") >= min_documents).drop("count")
    return join_lookup(
        short_lines, broadcast_if_small(common_hashes), content_keys, "inner"
    ).drop(*content_keys)


def _find_anchored_documents(hashed_docs: DataFrame, min_documents: int) -> DataFrame:
    """Filter to documents with shared fingerprints or common lines.

    Their positions are added as ``anchors`` and ``common``, respectively.
    """
    anchors = (
        _shared_fingerprints(hashed_docs)
        .unionByName(
            _common_lines(hashed_docs, min_documents), allowMissingColumns=True
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            collect_set("place").alias("anchors"),
            collect_set("common_place").alias("common"),
        )
    )
    anchors = broadcast_if_small(anchors, 4 * (size("anchors") + size("common")))
    return join_lookup(
        hashed_docs,
        anchors,
        {name: col(name) for name in _DOCUMENT_KEY_COLUMNS},
        "inner",
    )


def _extend_anchors(anchored_docs: DataFrame, min_lines: int) -> DataFrame:
    """Generate candidate spans by extending each window that selected an anchor, line by line.

    A duplicate run of up to ``min_lines`` lines matches one span. Longer runs are fully covered
    by overlapping spans of ``min_lines`` lines (at least two, to include intervening blank lines).
    Each common line is extended to every span that contains it.
    """
    lines = col("lines")
    max_width = max(min_lines, 2)

    def candidate_starts(position: Column) -> Column:
        return sequence(greatest(position - (min_lines - 1), lit(0)), position)

    def expand_anchor(anchor: Column) -> Column:
        starts = F.filter(
            candidate_starts(anchor), lambda start: lines[start]["selects"] == anchor
        )
        return _flat_map(
            starts, lambda start: build_spans(start, lines[start]["width"])
        )

    def expand_common_line(position: Column) -> Column:
        return _flat_map(
            candidate_starts(position),
            lambda start: build_spans(start, position - start + 1),
        )

    def build_spans(start: Column, min_width: Column) -> Column:
        widths = sequence(min_width, least(lit(max_width), size(lines) - start))
        return transform(
            widths, lambda width: hash_span(F.slice(lines, start + 1, width))
        )

    def hash_span(span: Column) -> Column:
        return struct(
            xxhash64(span["hash"]).alias("hash"),
            xxhash64(span["check"]).alias("check"),
            span[0]["number"].alias("first"),
            element_at(span, -1)["number"].alias("last"),
        )

    spans = _flat_map("anchors", expand_anchor), _flat_map("common", expand_common_line)
    return anchored_docs.select(*_DOCUMENT_KEY_COLUMNS, inline(concat(*spans)))


def _flat_map(values: Column | str, to_array: Callable[[Column], Column]) -> Column:
    return flatten(transform(values, to_array))


def _find_duplicate_lines(candidate_spans: DataFrame) -> DataFrame:
    """Collect each document's ``removed_lines`` from spans that duplicate an earlier span."""
    content_keys = {name: col(name) for name in _CONTENT_HASH_COLUMNS}
    location = struct(*_DOCUMENT_KEY_COLUMNS, "first")
    span_groups = candidate_spans.groupBy(*content_keys).agg(
        F.min(location).alias("original"), F.max(location).alias("end")
    )
    first_occurrences = broadcast_if_small(
        span_groups.filter(col("original") < col("end")).drop("end")
    )
    return (
        join_lookup(candidate_spans, first_occurrences, content_keys, "inner")
        .filter(location > col("original"))
        .select(
            *_DOCUMENT_KEY_COLUMNS, explode(sequence("first", "last")).alias("number")
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )
