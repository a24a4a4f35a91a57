"""Detect benchmark contamination in training documents using a positional inverted index.

The index stores the positions of each term. Candidate start positions for a phrase are found by
intersecting the posting lists of its rarest terms, each shifted back by the term's offset in the phrase.
The few remaining candidates are then verified against the document text, so the result is exact.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    document_key,
    materialize_lookup,
    pack_rows,
    unpack_rows,
    with_texts,
)
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

WINDOW_WORDS = 10
NUM_RAREST_TERMS = 2

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string can mark the position after a document's last word.
_END_SENTINEL = ""


def _tokenize(text_col: str) -> Column:
    text = F.coalesce(F.col(text_col), F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return item_id and phrase for each distinct window of ``width`` words. A shorter item yields one phrase."""
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS start"
    )
    return starts.select(
        "item_id", F.slice("words", "start", width).alias("phrase")
    ).distinct()


@dataclass(frozen=True)
class PositionalIndex:
    """Documents and their materialized postings: doc_id, text_hash, term and position (zero-based word index)."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, terms: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index every word of ``docs`` (doc_id, text), or only the search ``terms`` if given.

        Postings stay partitioned by document to avoid skew from frequent terms.
        """
        words_with_sentinel = F.concat(_tokenize("text"), F.lit([_END_SENTINEL]))
        tokenized = docs.select(
            document_key().alias("doc"), words_with_sentinel.alias("words")
        )
        postings = tokenized.select(
            "doc", F.posexplode_outer("words").alias("position", "term")
        )
        if terms is not None:
            vocabulary = (
                terms.select("term")
                .union(docs.sparkSession.range(1).select(F.lit(_END_SENTINEL)))
                .distinct()
            )
            postings = skew_join(
                postings, materialize_lookup(vocabulary), "term", "left_semi"
            )
        return cls(docs, materialise(postings.select("doc.*", "term", "position")))

    def lengths(self) -> DataFrame:
        """Return doc (the document key) and n_words for every indexed row."""
        sentinels = self.postings.filter(F.col("term") == _END_SENTINEL)
        return sentinels.selectExpr(
            "struct(doc_id, text_hash) AS doc", "CAST(position AS long) AS n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, num_terms: int = NUM_RAREST_TERMS
    ) -> DataFrame:
        """Find every in-order occurrence of each ``phrase``, allowing at most ``slop`` intervening words.

        Returns doc, phrase, start, end (exclusive) and gaps, which is 0 for an exact match.
        ``num_terms`` is the number of posting lists to intersect and does not affect the result.
        """
        if not 0 <= slop < 64 or num_terms < 1:
            raise ValueError(
                "slop must be from 0 to 63, and at least one posting list is needed"
            )
        plans = materialise(
            self._rarest_terms(phrases, num_terms).withColumn(
                "plan", F.monotonically_increasing_id()
            )
        )
        starts = skew_join(
            self._intersect(plans, slop, num_terms),
            plans.select("plan", "phrase"),
            "plan",
            "inner",
        )
        candidates = starts.groupBy("doc").agg(
            F.collect_list(F.struct("phrase", "start")).alias("candidates")
        )
        return _verify_candidates(
            with_texts(materialise(candidates), self.docs), slop
        ).distinct()

    def _rarest_terms(self, phrases: DataFrame, num_terms: int) -> DataFrame:
        """Return each distinct phrase with its rarest terms, dropping phrases with a term missing from the index."""
        frequencies = self.postings.groupBy("term").agg(F.count("*").alias("frequency"))
        terms = (
            phrases.select("phrase")
            .distinct()
            .select("phrase", F.posexplode("phrase").alias("offset", "term"))
        )
        sorted_terms = F.sort_array(
            F.collect_list(F.struct("frequency", "offset", "term"))
        )
        ranked = (
            skew_join(terms, frequencies, "term", "inner")
            .groupBy("phrase")
            .agg(sorted_terms.alias("terms"))
        )
        return ranked.filter("size(terms) = size(phrase)").withColumn(
            "terms", F.slice("terms", 1, num_terms)
        )

    def _intersect(self, plans: DataFrame, slop: int, num_terms: int) -> DataFrame:
        """Intersect each plan's posting lists and return plan, doc and start for every candidate position.

        Each list's candidate starts are encoded as 64-bit bitmaps. The intersection is then a single
        aggregation, which avoids a pairwise join of postings however often a document repeats a term.
        """
        probes = plans.selectExpr(
            "plan", "size(terms) AS lists", "posexplode(terms) AS (list, probe)"
        )
        probes = materialize_lookup(
            probes.select("plan", "lists", "list", "probe.term", "probe.offset")
        )
        start_ranges = (
            skew_join(self.postings, probes, "term", "inner")
            .filter("position >= offset")
            .selectExpr(
                "*",
                f"greatest(position - offset - {slop}, 0) AS low",
                "position - offset AS high",
            )
            .selectExpr("*", "explode(sequence(low - low % 64, high, 64)) AS base")
        )
        bitmap_sql = "shiftleft(-1L, greatest(low - base, 0)) & shiftrightunsigned(-1L, greatest(base + 63 - high, 0))"
        # A phrase with fewer than num_terms terms reuses its posting lists.
        intersect_sql = " & ".join(
            f"bit_or(IF(list = {i} % lists, {bitmap_sql}, 0L))"
            for i in range(num_terms)
        )
        bitmaps = start_ranges.groupBy("plan", "doc_id", "text_hash", "base").agg(
            F.expr(intersect_sql).alias("starts")
        )
        bits = bitmaps.filter("starts != 0").selectExpr(
            "*", "explode(sequence(0, 63)) AS bit"
        )
        return bits.filter("getbit(starts, bit) = 1").selectExpr(
            "plan", "struct(doc_id, text_hash) AS doc", "base + bit AS start"
        )


def _verify_candidates(candidate_docs: DataFrame, slop: int) -> DataFrame:
    """Verify candidates against the document text, greedily matching each phrase word at its earliest position."""
    gaps_sql = f"""aggregate(
        slice(words, c.start + 1, size(c.phrase) + {slop}),
        named_struct('matched', 0, 'gaps', 0),
        (seen, word) -> CASE
            WHEN seen.matched = size(c.phrase) THEN seen
            WHEN word = c.phrase[seen.matched] THEN named_struct('matched', seen.matched + 1, 'gaps', seen.gaps)
            ELSE named_struct('matched', seen.matched, 'gaps', seen.gaps + 1) END,
        seen -> IF(seen.matched = size(c.phrase), seen.gaps, NULL))"""
    first_word_filter_sql = "filter(candidates, c -> get(words, c.start) = c.phrase[0])"
    # Wrapping the tokens in a generator stops the optimizer from re-tokenizing the text for every candidate.
    tokenized = candidate_docs.select(
        "doc", "candidates", F.explode_outer(F.array(_tokenize("text"))).alias("words")
    )
    matches_sql = f"transform({first_word_filter_sql}, c -> struct(c.phrase, c.start, {gaps_sql} AS gaps))"
    evaluated = tokenized.selectExpr("doc", f"inline_outer({matches_sql})")
    return evaluated.filter("gaps IS NOT NULL").selectExpr(
        "doc", "phrase", "start", "start + size(phrase) + gaps AS end", "gaps"
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> tuple[PositionalIndex, DataFrame]:
    """Index ``docs`` on the terms of ``benchmark`` (item_id, text) and search for every benchmark window.

    Returns the index and the ``PositionalIndex.search`` matches, with the ``item_ids`` that contain each phrase.
    """
    windows = benchmark_windows(benchmark, width)
    phrases = materialise(
        windows.groupBy("phrase").agg(
            F.collect_set(F.expr("string(item_id)")).alias("item_ids")
        )
    )
    index = PositionalIndex.build(
        docs, phrases.select(F.explode("phrase").alias("term"))
    )
    return index, skew_join(index.search(phrases, slop), phrases, "phrase", "inner")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and near_item_ids for each row of ``docs``.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists the matched items as sorted strings.
    ``near_item_ids`` lists the items that match only with up to ``slop`` inserted words.

    Null and empty texts have no words in either input. An item with a null ID counts toward hits but is not listed.
    Rows with null or duplicate doc_ids are preserved, and other columns are ignored. An empty benchmark produces
    no hits, and empty ``docs`` produce an empty result.
    """
    index, matches = find_passages(docs, benchmark, width, slop)
    hits = matches.groupBy("doc").agg(
        F.expr(
            "size(array_distinct(flatten(collect_set(sequence(start, end - 1)) FILTER (WHERE gaps = 0)))) AS n_hit"
        ),
        F.expr(
            "array_distinct(flatten(collect_set(item_ids) FILTER (WHERE gaps = 0))) AS exact"
        ),
        F.expr("flatten(collect_set(item_ids)) AS matched"),
    )
    return skew_join(index.lengths(), hits, "doc").selectExpr(
        "doc.doc_id",
        "n_words",
        "CAST(nvl(n_hit, 0) AS long) AS n_hit",
        "nvl(sort_array(exact), array()) AS item_ids",
        "nvl(sort_array(array_except(matched, exact)), array()) AS near_item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark window, leaving the rest unchanged."""
    _, matches = find_passages(docs, benchmark, width, slop)
    contaminated_keys = materialize_lookup(matches.select("doc").distinct())
    return unpack_rows(
        skew_join(
            pack_rows(docs, doc=document_key()), contaminated_keys, "doc", "left_anti"
        )
    )
