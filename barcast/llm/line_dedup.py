"""Remove exact and near-duplicate lines across a corpus with a deletion-neighbourhood join, using only SQL functions.

A variant of a line has a gap marker in place of a deleted character, or between two characters (Bocek, Hunt and
Stiller, 2007). Lines are within k edits if and only if they share a variant with k markers. Each line is therefore
verified only against the earliest line for each of its variants, without enumerating all pairs that share a variant.

Nearly all variants in a corpus are unique to one line. For one edit, these are pruned in bulk with no false negatives
by deleting whole segments first: lines can share a variant only inside a segment whose deletion makes them equal.
For more edits, whole lines are pruned by the pigeonhole principle: k edits must leave one of a line's k + 1 segments
unchanged and close to its original position.

Long lines go through the same join a second time at word level, where substituting, inserting or deleting a word is
one edit. Those rows are flagged with `by_words` and hold the line's words separated by single spaces.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from barcast.llm.frames import evaluate_once, prefilter_by_keys
from barcast.partitioning import join_skewed_lookup
from barcast.session import stage

NUM_SEGMENTS = 8
SHORT_SPAN_LENGTH = 16


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    words_per_edit: int = 10,
) -> DataFrame:
    """Find lines within `max_edits` edits of an earlier line, returning `place`, the `earlier` place and `distance`.

    Edits are counted in characters, or alternatively in words if both lines have at least `words_per_edit` words per
    allowed edit; `by_words` indicates which. Words are split on ASCII whitespace. `max_edits=0` finds exact duplicates.

    A place is a struct of `doc_id`, `version` (a hash of the text) and `line_no` (zero-based), ordered by those fields
    with null ids first. The earlier line may be in the same document, and may itself be a duplicate. Lines are split on
    line feeds; blank lines and lines shorter than `min_chars` are ignored. With `max_edits` above 1, a line of n
    characters that shares a segment with another emits about (2n) ** max_edits variants, which is slow for long lines.
    """
    if max_edits < 0:
        raise ValueError("The edit bound can't be negative.")
    texts = documents.select("doc_id", xxhash64("text").alias("version"), "text")
    lines = _explode_lines(texts, min_chars).withColumn(
        "words", _normalise_whitespace(col("line"))
    )
    lines = lines.selectExpr(
        "*", "length(line) AS n_chars", f"{_length_sql('words', 'true')} AS n_words"
    )
    char_signatures, word_signatures = (
        (
            _half_signatures(*unit_args)
            if max_edits == 1
            else _pigeonhole_signatures(*unit_args, max_edits)
        )
        for unit_args in (("line", "n_chars", "false"), ("words", "n_words", "true"))
    )
    segments = when(
        col("n_words") >= words_per_edit * max_edits,
        concat(char_signatures, word_signatures),
    ).otherwise(char_signatures)
    digest = unhex(sha2("line", 256)).substr(1, 16)
    hashed_lines = stage(
        lines.select("place", digest.alias("digest"), segments.alias("segments"))
    )

    digest_stats = hashed_lines.groupBy("digest").agg(
        F.min("place").alias("earlier"), F.count("*").alias("copies")
    )
    occurrences = join_skewed_lookup(
        hashed_lines.select("digest", "place"),
        _hint_shuffle_hash(digest_stats.filter("copies > 1")),
        ["digest"],
        "inner",
    )
    later_occurrences = occurrences.filter("earlier < place")
    exact_duplicates = stage(
        later_occurrences.selectExpr(
            "place", "earlier", "0 AS distance", "false AS by_words"
        ).distinct()
    )
    if max_edits == 0:
        return exact_duplicates
    distinct_lines = stage(
        hashed_lines.select("place", "segments").join(
            _hint_shuffle_hash(exact_duplicates), "place", "left_anti"
        )
    )
    return exact_duplicates.union(
        stage(
            _find_near_duplicates(
                distinct_lines.select("place", inline("segments")), texts, max_edits
            )
        )
    )


def remove_duplicate_lines(
    documents: DataFrame,
    count_as: str | None = None,
    drop_emptied: bool = False,
    **kwargs,
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines`, storing the number removed in column `count_as`, if given.

    A row left with only blank lines is kept unless `drop_emptied` is set. Null and blank texts are unchanged.
    Rows with the same id and text are treated as one document and keep the same lines.
    """
    locations = find_duplicate_lines(documents, **kwargs).select("place.*")
    removals = locations.groupBy(struct("doc_id", "version").alias("key")).agg(
        collect_list("line_no").alias("gone")
    )
    join_key = struct("doc_id", xxhash64("text").alias("version"))
    rows = join_skewed_lookup(
        documents.select(struct("*").alias("row"), join_key.alias("key")),
        _hint_shuffle_hash(removals),
        ["key"],
    )
    rows = rows.select(
        "row",
        "gone",
        evaluate_once(when(isnotnull("gone"), split("row.text", "\n"))).alias("lines"),
    )
    deduplicated_text = expr(
        "array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\\n')"
    )
    row = col("row").withField("text", coalesce(deduplicated_text, "row.text"))
    if count_as:
        row = row.withField(count_as, coalesce(array_size("gone"), lit(0)).cast("long"))
    rows = rows.select("gone", evaluate_once(row).alias("row"))
    return (
        rows.filter(isnull("gone") | col("row.text").rlike(r"\S"))
        if drop_emptied
        else rows
    ).select("row.*")


def _hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller side when both grow with the corpus, to avoid sorting the larger side."""
    return rows.hint("shuffle_hash")


def _explode_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    meets_min_length = col("line").substr(max(min_chars, 1), 1) != ""
    lines = lines.filter(col("line").rlike(r"\S") & meets_min_length)
    return lines.select(struct("doc_id", "version", "line_no").alias("place"), "line")


def _normalise_whitespace(line: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Most lines are already single-spaced and skip the slow regex."""
    has_irregular_whitespace = reduce(or_, map(line.contains, ["  ", *"\t\v\f\r"]))
    return trim(
        when(has_irregular_whitespace, regexp_replace(line, r"\s+", " ")).otherwise(
            line
        )
    )


def _length_sql(line: str, by_words: str = "by_words") -> str:
    """Return SQL for the length of a non-empty line, in characters or words."""
    return f"if({by_words}, octet_length({line}) - octet_length(replace({line}, ' ')) + 1, length({line}))"


def _prefix_sql(text: str, count: str, by_words: str = "by_words") -> str:
    return f"if({by_words}, substring_index({text}, ' ', int({count})), left({text}, int({count})))"


def _suffix_sql(text: str, count: str, by_words: str = "by_words") -> str:
    return f"if({by_words}, substring_index({text}, ' ', -int({count})), substr({text}, -int({count}), int({count})))"


def _slice_sql(text: str, offset: str, size: str, by_words: str = "by_words") -> str:
    return _suffix_sql(
        _prefix_sql(text, f"{offset} + {size}", by_words), size, by_words
    )


def _half_signatures(line: str, length: str, by_words: str) -> Column:
    """Build `_segment_signatures` for a line's two halves. Avoids Spark's slow lambdas, as it runs on every line."""
    signatures = []
    for extra in (0, 1):
        n = f"({length} - {extra})"
        prefix_length = f"int({n} div 2)"
        suffix_length = f"int(({n} + 1) div 2)"
        deletions = ("0", prefix_length, _suffix_sql(line, suffix_length, by_words)), (
            prefix_length,
            suffix_length,
            _prefix_sql(line, prefix_length, by_words),
        )
        for half_index, (offset, size, remainder) in enumerate(deletions):
            signatures.append(
                f"""named_struct(
                'context', xxhash64({by_words}, {n}, {half_index}, {remainder}),
                'extra', {extra}, 'skip', {offset}, 'size', {size} + {extra}, 'by_words', {by_words})"""
            )
    return array(*map(expr, signatures))


def _segment_signatures(text: str, length: str, context: str, count: int) -> Column:
    """Build a deletion signature for each of a text's `count` segments: its span and a hash of the remaining text.

    Each segment is emitted twice: once with boundaries based on the text's own length, and once with boundaries that
    match a text one unit shorter, placing that `extra` unit inside the deleted segment.
    """
    prefix = _prefix_sql(text, "span.from")
    suffix = _suffix_sql(text, f"{length} - span.to")
    return expr(
        f"""
        flatten(transform(sequence(bigint({length}), greatest({length} - 1, 0)), (n, extra) ->
            transform(
                transform(sequence(0, least(greatest(n, 1), {count}) - 1), part -> named_struct(
                    'from', int(part * n div least(greatest(n, 1), {count})),
                    'to', int((part + 1) * n div least(greatest(n, 1), {count})) + extra)),
                span -> named_struct(
                    'context', xxhash64({context}, n, span.from, {prefix}, {suffix}),
                    'extra', extra, 'skip', span.from, 'size', span.to - span.from))))"""
    )


def _pigeonhole_signatures(
    line: str, length: str, by_words: str, max_edits: int
) -> Column:
    """Build whole-line signatures, with a context hash per segment it may share with a line of equal or shorter length.

    At least one segment of that line is unchanged and is preceded by no more edits than segments, which bounds its
    shift (Li, Deng, Wang and Feng, 2011). `extra` is 0 for the line's own segments.
    """
    start, end = (
        f"({segment_index}) * n div {max_edits + 1}"
        for segment_index in ("part", "part + 1")
    )
    suffix = _suffix_sql(
        line, f"greatest({length} - greatest({start} + shift, 0), 0)", by_words
    )
    segment = _prefix_sql(suffix, f"{end} - {start}", by_words)
    return expr(
        f"""
        flatten(transform(sequence(bigint({length}), greatest({length} - {max_edits}, 0)), (n, extra) ->
            flatten(transform(sequence(0, {max_edits}), part ->
                transform(sequence(-part, part), shift -> named_struct(
                    'context', xxhash64({by_words}, n, part, {segment}),
                    'extra', extra + abs(shift), 'skip', 0, 'size', {length}, 'by_words', {by_words}))))))"""
    )


def _filter_shared_contexts(segments: DataFrame) -> DataFrame:
    """Keep segments whose context (the hash of the text left after deletion) is shared with another line."""
    contexts = segments.groupBy("context").agg(
        expr("count(*) > 1 AND min(extra) = 0").alias("shared")
    )
    shared_contexts = stage(contexts.filter("shared").select("context"))
    return segments.join(
        _hint_shuffle_hash(shared_contexts), "context", "left_semi"
    ).drop("extra")


def _find_near_duplicates(
    segments: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Find near-duplicates among the distinct lines, fetching text only for lines that share a context hash."""
    candidate_segments = _filter_shared_contexts(segments)
    if max_edits > 1:
        candidate_segments = candidate_segments.withColumn(
            "context", lit(0)
        )  # One neighbourhood per line, not per shared segment.
    candidates = stage(_with_line_text(stage(candidate_segments), texts))
    span_expr = f"{_slice_sql('line', 'skip', 'size')} AS stretch"
    spans = candidates.selectExpr(
        "place", "by_words", "context", "skip AS start", "size", span_expr
    )
    while (
        max_edits == 1 and not spans.filter(col("size") > SHORT_SPAN_LENGTH).isEmpty()
    ):
        signatures = inline(
            _segment_signatures("stretch", "size", "context", NUM_SEGMENTS)
        )
        subspans = spans.select("place", "by_words", "start", "stretch", signatures)
        subspan_exprs = [
            "start + skip AS start",
            "size",
            f"{_slice_sql('stretch', 'skip', 'size')} AS stretch",
        ]
        spans = stage(
            _filter_shared_contexts(
                subspans.selectExpr(
                    "place", "by_words", "context", "extra", *subspan_exprs
                )
            )
        )

    variants = _variants(spans, max_edits)
    variant_stats = variants.groupBy("variant").agg(
        F.min("span").alias("other"), F.count("*").alias("lines")
    )
    matches = join_skewed_lookup(
        variants, variant_stats.filter("lines > 1"), ["variant"], "inner"
    ).filter("other.place < span.place")
    earliest_matches = matches.groupBy(col("span.place")).agg(
        F.min(struct("other", "span")).alias("match")
    )
    return _verify_matches(
        earliest_matches.select("match.*"),
        candidates.select("place", "by_words", "line"),
        max_edits,
    )


def _with_line_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segments_by_doc = segments.groupBy(
        struct("place.doc_id", "place.version").alias("key")
    )
    segments_by_doc = stage(
        segments_by_doc.agg(collect_set(struct(*segments.columns)).alias("segments"))
    )
    keyed_texts = prefilter_by_keys(
        texts.select(struct("doc_id", "version").alias("key"), "text"),
        segments_by_doc,
        "key",
    )
    joined = keyed_texts.join(segments_by_doc, "key").select(
        "segments", evaluate_once(split("text", "\n")).alias("lines")
    )
    segments_with_line = transform(
        "segments", lambda s: s.withField("line", get("lines", s.place.line_no))
    )
    normalised_line = when(
        col("by_words"), _normalise_whitespace(col("line"))
    ).otherwise(col("line"))
    return joined.select(inline(segments_with_line)).withColumn("line", normalised_line)


def _variants(stretches: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant whose gap markers fall within the span. The marker is a line feed, which no line contains."""
    rows = stretches.selectExpr("*", "struct(place, by_words, start, size) AS span")
    prefix = _prefix_sql("stretch", "gap div 2")
    suffix = _suffix_sql("stretch", "size - (gap + 1) div 2")
    variant_expr = f"if(by_words, trim(concat({prefix}, ' \\n ', {suffix})), concat({prefix}, '\\n', {suffix})) AS stretch"
    for _ in range(max_edits):
        rows = rows.selectExpr("*", "explode(sequence(0, 2 * size)) AS gap")
        rows = rows.selectExpr(
            "span", "by_words", "context", "size + 1 - gap % 2 AS size", variant_expr
        )
    return rows.selectExpr("span", "xxhash64(by_words, context, stretch) AS variant")


def _word_edit_distance(one: Column, other: Column) -> Column:
    """Compute word-level edit distance by encoding each distinct word as one supplementary-plane Unicode character."""
    word_arrays = [regexp_extract_all(text, lit(r"\S+"), 0) for text in (one, other)]

    def encode_word(word: Column) -> Column:
        return lpad(
            F.hex(array_position(array_union(*word_arrays), word) + 0xFFFF), 8, "0"
        )

    return levenshtein(
        *(
            decode(unhex(array_join(transform(words, encode_word), "")), "UTF-32")
            for words in word_arrays
        )
    )


def _verify_matches(matches: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs whose line text is identical outside the matched spans and within `max_edits` inside them."""
    pairs = matches.selectExpr(
        "span.place", "span.by_words", "other.place AS earlier", "span", "other"
    )
    pairs = pairs.join(lines, ["place", "by_words"]).distinct()
    pairs = pairs.join(
        lines.toDF("earlier", "by_words", "other_line"), ["earlier", "by_words"]
    )

    def split_at_span(line: str, span: str) -> tuple[Column, Column]:
        start, size = f"{span}.start", f"{span}.size"
        prefix = _prefix_sql(line, start)
        suffix = _suffix_sql(line, f"{_length_sql(line)} - {start} - {size}")
        return expr(f"concat({prefix}, '\\n', {suffix})"), expr(
            _slice_sql(line, start, size)
        )

    (context, span_text), (other_context, other_span_text) = split_at_span(
        "line", "span"
    ), split_at_span("other_line", "other")
    word_distance = when(
        col("by_words"), _word_edit_distance(span_text, other_span_text)
    )
    distance = when(
        context == other_context,
        word_distance.otherwise(levenshtein(span_text, other_span_text)),
    )
    scored_pairs = pairs.select(
        "place", "earlier", evaluate_once(distance).alias("distance"), "by_words"
    )
    return scored_pairs.filter(col("distance") <= max_edits).distinct()
