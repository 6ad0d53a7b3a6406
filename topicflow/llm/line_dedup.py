"""Remove duplicate and near-duplicate lines across a corpus with an exact set-similarity join.

Implements PPJoin (Xiao et al., 2008) using only DataFrame operations. Each line is a set of words, ordered
rarest first. Similar sets must share one of their first few words (prefix filter), have similar sizes
(length filter), and have enough words after the first shared one (positional filter). Parity bitmaps
(Sandes et al., 2020) give a lower bound on their Hamming distance. The filters produce no false negatives,
and the remaining candidate pairs are verified on their full word sets, using a 64-bit hash per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import once
from topicflow.llm.frames import column, broadcast_if_small, temp_column_name, saved
from topicflow.session import cached, configured

_BITMAP_COLUMNS = ["parity", "half", "quarters"]
# Set sizes above which 128-bit and 256-bit bitmaps are needed to filter out unrelated sets.
_HALF_ABOVE, _QUARTERS_ABOVE = 48, 128
_FAMILY_SIZE = 16
_LEADERS_PER_FAMILY, _LEADERS_PER_LINE = 16, 2
_WORD_SETTINGS = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Hashes are truncated with a narrowing cast, which ANSI mode rejects on overflow.
    "spark.sql.ansi.enabled": "false",
    # Most words miss the small first-level aggregation hash map and would be looked up twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Hash cardinality is too high to benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# Counting hashes is much faster with the vectorized first-level hash map, provided all keys fit in it.
_COUNTER_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "true",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
}


@dataclass(frozen=True)
class _JaccardThreshold:
    """Builds integer-arithmetic SQL expressions for a Jaccard similarity threshold of ``top / bottom``."""

    top: int
    bottom: int

    def prefix(self, size: str) -> str:
        """Return SQL for the prefix length that guarantees a shared word with any similar set."""
        return f"int({size} * {self.bottom - self.top}L div {self.bottom} + 1)"

    def short_prefix(self, size: str) -> str:
        """Return SQL for the shorter prefix length that suffices when the other set is at least as large."""
        return (
            f"int({size} * {self.bottom - self.top}L div {self.bottom + self.top} + 1)"
        )

    def may_match(self) -> str:
        """Return a SQL predicate applying the bitmap filter (64-bit first) and length filter to ``a`` and ``b``."""
        within_bound = f"* {self.bottom + self.top}L <= (a.size + b.size) * {self.bottom - self.top}L"
        return (
            f"bit_count(a.parity ^ b.parity) {within_bound} AND {_hamming_lower_bound()} {within_bound} AND "
            f"least(a.size, b.size) * {self.bottom}L >= greatest(a.size, b.size) * {self.top}L"
        )

    def is_enough(self, overlap: str) -> str:
        """Return a SQL predicate for whether sets ``a`` and ``b`` meet the threshold with ``overlap`` shared words."""
        return (
            f"{overlap} * {self.bottom + self.top}L >= (a.size + b.size) * {self.top}L"
        )


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    rarity_bits: int = 20,
) -> DataFrame:
    """Remove duplicate lines from each text, and add ``n_lines`` and ``removed_lines`` (zero-based line numbers).

    Texts are split on line feeds, and lines into lowercase words on spaces, tabs and carriage returns.
    A line is removed if its word set has a Jaccard similarity of at least ``threshold`` with any earlier line,
    even one that is itself removed. Lines are ordered by document id (nulls first), then text hash, then line
    number. Rows with the same id and text are treated as one document and get the same result.

    Blank lines are preserved. No rows are dropped, even if their text becomes empty; a null text stays null and
    has no lines. Empty input gives empty output. Words are counted in 2 ** ``rarity_bits`` hash buckets; the
    bucket count bounds the broadcast size and affects only performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    text = column(text_col).cast("string")
    doc_key = F.struct(column(id_col).alias("id"), F.xxhash64(text).alias("version"))
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))

    with configured(docs.sparkSession, _WORD_SETTINGS):
        with cached(_hash_lines(texts), eager=True) as hashed_lines:
            line_sets = saved(
                _first_occurrences(hashed_lines, jaccard, rarity_bits), "line-sets"
            )
        known_duplicates = broadcast_if_small(
            _verify_candidate_pairs(
                _family_pairs(line_sets, jaccard), line_sets, texts, jaccard
            ),
            "settled-lines",
        )
        prefix_duplicates = _verify_candidate_pairs(
            _prefix_pairs(line_sets, known_duplicates, jaccard),
            line_sets,
            texts,
            jaccard,
        )
        unique_lines = line_sets.join(
            broadcast_if_small(
                known_duplicates.union(prefix_duplicates), "matched-lines"
            ),
            "line",
            "left_anti",
        )

    key_col, unique_col, lines_col, removed_col = (
        temp_column_name(name) for name in ("doc", "kept", "lines", "removed")
    )
    unique_per_doc = _collect_per_doc(unique_lines, F.col("place.line_no")).toDF(
        key_col, unique_col
    )
    indices_sql = f"transform({lines_col}, (line, n) -> n)"
    non_blank_sql = f"filter({indices_sql}, n -> {_is_non_blank(f'{lines_col}[n]')})"
    deduped_text_sql = f"array_join(transform(array_except({indices_sql}, {removed_col}), n -> {lines_col}[n]), '\\n')"
    return (
        docs.join(
            broadcast_if_small(unique_per_doc, "kept-lines"),
            doc_key == F.col(key_col),
            "left",
        )
        .withColumn(
            lines_col, F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))
        )
        .withColumn(
            removed_col,
            F.expr(f"array_except({non_blank_sql}, nvl({unique_col}, array()))"),
        )
        .withColumn(
            text_col,
            F.when(F.size(removed_col) > 0, F.expr(deduped_text_sql)).otherwise(text),
        )
        .withColumns(
            {"n_lines": F.size(lines_col), "removed_lines": F.col(removed_col)}
        )
        .drop(key_col, unique_col, lines_col, removed_col)
    )


def _words(line: str) -> str:
    """Return SQL for the hashes of a line's distinct words.

    Splitting on a single character is much faster than on a regex, as is searching bytes rather than strings.
    """
    has_tab_or_cr = " OR ".join(
        rf"contains(binary({line}), binary('\{escape}'))" for escape in "tr"
    )
    normalized = rf"IF({has_tab_or_cr}, regexp_replace({line}, '[\t\r]', ' '), {line})"
    words = f"split(lower({normalized}), ' ')"
    return (
        f"array_except(transform({words}, word -> xxhash64(word)), array(xxhash64('')))"
    )


def _is_non_blank(line: str) -> str:
    return rf"(ascii({line}) > 32 OR {line} RLIKE '[^ \t\r]')"


def _collect_per_doc(lines: DataFrame, item: Column) -> DataFrame:
    """Collect ``item`` from each line into an ``items`` array per ``doc``.

    A document's lines span partitions, so aggregate only after the shuffle. The key starts with a number to sort on.
    """
    items = lines.select(
        "place.doc.version", "place.doc", item.alias("item")
    ).repartition("version", "doc")
    return (
        items.groupBy("version", "doc")
        .agg(F.collect_list("item").alias("items"))
        .drop("version")
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's position (``place``), ``digest`` and 32-bit word hashes (``words``)."""
    return (
        texts.selectExpr("doc", r"posexplode(split(text, '\n')) AS (line_no, content)")
        .filter(_is_non_blank("content"))
        .selectExpr("struct(doc, line_no) AS place", f"{_words('content')} AS words")
        .selectExpr(
            "place", "xxhash64(words) AS digest", "CAST(words AS ARRAY<INT>) AS words"
        )
    )


def _first_occurrences(
    lines: DataFrame, jaccard: _JaccardThreshold, rarity_bits: int
) -> DataFrame:
    """Drop exact duplicates, keeping each line's first position (``place``) and assigning a unique id (``line``).

    A word's *token* is its quantized frequency followed by part of its hash. Token collisions only add
    candidate pairs. A line's signature consists of its ``size``, token ``prefix`` and token bitmap.
    ``families`` holds blocking keys, hashed from a few word trigrams and the min/max word hashes; some survive small edits.
    """
    masks = _rarity_masks(lines, rarity_bits).scalar()

    def to_token(word: Column) -> Column:
        return F.coalesce(
            masks[F.shiftrightunsigned(word, 32 - rarity_bits)].bitwiseXOR(word),
            F.lit(0),
        )

    trigram_hashes = [F.hash(F.slice("words", start, 3)) for start in (1, 4, -3)]
    min_max_hash = F.expr(
        "hash(array_min(words), array_max(words), array_min(CAST(words AS ARRAY<SMALLINT>)))"
    )
    signatures = lines.select(
        "place",
        "digest",
        F.size("words").alias("size"),
        F.array(*trigram_hashes, min_max_hash).alias("families"),
        F.sort_array(F.transform("words", to_token)).alias("tokens"),
    ).selectExpr(
        "* EXCEPT (tokens)",
        f"slice(tokens, 1, {jaccard.prefix('size')}) AS prefix",
        *_bitmap(),
    )
    distinct_lines = signatures.groupBy(*signatures.columns[1:]).agg(
        F.min("place").alias("place")
    )
    return distinct_lines.drop("digest").withColumn(
        "line", F.monotonically_increasing_id()
    )


def _rarity_masks(lines: DataFrame, rarity_bits: int) -> DataFrame:
    """Return a single row with an array of XOR masks, indexed by the top ``rarity_bits`` bits of a word hash.

    Each mask replaces the top six bits of the hash with the quantized log frequency of its bucket, based on
    how many lines contain the bucket's words. The input is coalesced so that each core builds one set of counters.
    """
    counts = (
        lines.coalesce(lines.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("explode(words) AS word")
        .groupBy(F.expr(f"shiftrightunsigned(word, {32 - rarity_bits}) AS slot"))
        .count()
        .union(lines.sparkSession.range(2**rarity_bits).selectExpr("int(id)", "1L"))
    )
    log_frequency = "int(least(1.5 * log2(sum(count)), 63)) - 32"
    masks = (
        counts.groupBy("slot")
        .agg(
            F.expr(
                f"slot * 64L + ((({log_frequency}) ^ shiftright(slot, {rarity_bits - 6})) & 63) AS entry"
            )
        )
        .agg(
            F.expr(
                "transform(sort_array(collect_list(entry)), entry -> shiftleft(int(entry), 26)) AS masks"
            )
        )
    )
    with configured(lines.sparkSession, _COUNTER_SETTINGS):
        return saved(masks, "word-rarity")


def _bitmap() -> list[str]:
    """Return SQL for a 256-bit XOR token bitmap. ``parity`` folds it to 64 bits; the other columns recover the rest."""

    def parity_sql(first_bit: int) -> str:
        flipped = "bits ^ shiftleft(1L, token)"
        merge_sql = (
            f"IF((token & 255) >= {first_bit}, {flipped}, bits)"
            if first_bit
            else flipped
        )
        return f"aggregate(tokens, 0L, (bits, token) -> {merge_sql})"

    return [
        f"{parity_sql(0)} AS parity",
        f"IF(size > {_HALF_ABOVE}, {parity_sql(128)}, NULL) AS half",
        f"IF(size > {_QUARTERS_ABOVE}, struct({parity_sql(64)} AS three, {parity_sql(192)} AS one), NULL) AS quarters",
    ]


def _hamming_lower_bound() -> str:
    """Return SQL for a lower bound on the Hamming distance of ``a`` and ``b``, using the widest bitmap both have."""
    xor4, xor3, xor2, xor1 = (
        f"(a.{name} ^ b.{name})"
        for name in ("parity", "quarters.three", "half", "quarters.one")
    )
    diffs_by_width = (
        [f"{xor4} ^ {xor3}", f"{xor3} ^ {xor2}", f"{xor2} ^ {xor1}", xor1],
        [f"{xor4} ^ {xor2}", xor2],
        [xor4],
    )
    return f"coalesce({', '.join(' + '.join(f'bit_count({diff})' for diff in diffs) for diffs in diffs_by_width)})"


def _family_pairs(line_sets: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Pair each line in a large block (``family``) with the closest of a few early representatives (``leaders``).

    One match is enough to remove a line, so this resolves the variants of a heavily duplicated line at
    linear cost, and the subsequent prefix join does not need to pair them with each other.
    """
    block_key_sql = "explode(array_except(families, array(hash(array())))) AS family"
    members = line_sets.selectExpr(
        "line", "place", "size", *_BITMAP_COLUMNS, block_key_sql
    )
    large_blocks = (
        members.groupBy("family")
        .count()
        .filter(f"count >= {_FAMILY_SIZE}")
        .select("family")
    )
    with configured(line_sets.sparkSession, _COUNTER_SETTINGS):
        large_blocks = broadcast_if_small(large_blocks, "large-families")
    members = saved(members.join(large_blocks, "family"), "family-members")
    representatives = (
        members.groupBy(
            "family", F.pmod(F.hash("family", "place"), F.lit(_LEADERS_PER_FAMILY))
        )
        .agg(F.min(F.struct("place", "line", "size", *_BITMAP_COLUMNS)).alias("leader"))
        .select("family", "leader.*")
    )
    join_condition = F.expr(
        f"a.family = b.family AND a.place > b.place AND {jaccard.may_match()}"
    )
    return (
        members.alias("a")
        .join(broadcast_if_small(representatives, "leaders").alias("b"), join_condition)
        .groupBy("a.line")
        .agg(
            F.expr(
                f"sort_array(collect_set(struct({_hamming_lower_bound()}, b.line))) AS leaders"
            )
        )
        .selectExpr("line", f"explode(slice(leaders.line, 1, {_LEADERS_PER_LINE}))")
    )


def _prefix_pairs(
    line_sets: DataFrame, known_duplicates: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return candidate pairs that pass all filters, skipping pairs where both lines are known duplicates."""
    flagged_sets = line_sets.join(
        known_duplicates.withColumn("is_settled", F.lit(True)), "line", "left"
    )

    def build_postings(df: DataFrame, prefix: str) -> DataFrame:
        entries = df.selectExpr(
            "line",
            "size",
            *_BITMAP_COLUMNS,
            f"posexplode({prefix}) AS (position, token)",
        )
        return entries.selectExpr(
            "token", "line", "size", "size - position AS rest", *_BITMAP_COLUMNS
        )

    probe_postings = build_postings(flagged_sets.filter("is_settled IS NULL"), "prefix")
    index_postings = build_postings(
        flagged_sets,
        f"IF(is_settled, prefix, slice(prefix, 1, {jaccard.short_prefix('size')}))",
    )
    filters = f"{jaccard.is_enough('least(a.rest, b.rest)')} AND {jaccard.may_match()}"
    join_condition = F.expr(f"a.token = b.token AND a.line != b.line AND {filters}")
    return (
        probe_postings.alias("a")
        .join(index_postings.alias("b"), join_condition)
        .select("a.line", "b.line")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, line_sets: DataFrame, texts: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the later ``line`` of each pair that meets the threshold. Only candidate lines' words are shuffled."""
    pairs = pairs.toDF("x", "y").selectExpr(
        "least(x, y) AS one", "greatest(x, y) AS other"
    )
    pairs = saved(pairs.distinct(), "line-pairs")
    candidate_ids = pairs.selectExpr("explode(array(one, other)) AS line").distinct()
    candidate_sets = line_sets.join(
        broadcast_if_small(candidate_ids, "paired-lines"), "line"
    )
    candidates_per_doc = _collect_per_doc(
        candidate_sets, F.struct("line", "place.line_no")
    ).toDF("doc", "wanted")
    candidate_words = saved(
        texts.join(broadcast_if_small(candidates_per_doc, "wanted-lines"), "doc")
        .selectExpr("doc", "wanted", once(r"split(text, '\n')", "lines"))
        .selectExpr(
            "doc",
            "inline(transform(wanted, w -> struct(w.line, w.line_no, lines[w.line_no] AS content)))",
        )
        .distinct()
        .selectExpr(
            "line", "struct(doc, line_no) AS place", f"{_words('content')} AS words"
        ),
        "paired-words",
    ).withColumn("size", F.size("words"))
    return (
        pairs.join(candidate_words.alias("a"), F.expr("one = a.line"))
        .join(candidate_words.alias("b"), F.expr("other = b.line"))
        .filter(jaccard.is_enough("size(array_intersect(a.words, b.words))"))
        .selectExpr("IF(a.place > b.place, a.line, b.line) AS line")
        .distinct()
    )
