"""Detect the licence of every file in a directory tree using only DataFrame operations.

Licence-related passages in each file are compared with templates by cosine similarity of sparse
TF-IDF vectors over unigrams and bigrams. A file that declares no licence inherits one from the nearest
ancestor directory that contains a licence file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    countDistinct,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tastemap.llm.corpus import deduplicate_by_id, or_empty, stage
from tastemap.llm.license_templates import TEMPLATES, UNKNOWN_LICENSE
from tastemap.operators.joins import HotKeys, join_dimension, salted_join
from tastemap.runtime import create_small_df

MIN_SIMILARITY = 0.7

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"
# Matches a lowercased header that refers to a licence file for its terms.
_LICENSE_REFERENCE_PATTERN = r"(?:licen[cs]e|copying)(?:\.\w+)?\W+file|\b(?:see|file)\W+(?:the\W+)?(?:licen[cs]e|copying)\b"
# Lines with no word characters separate paragraphs, including inside comment blocks.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\w\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|[.!?] "


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each file's declared licence, falling back to the nearest licence file in an ancestor directory.

    ``files`` has doc_id, path (slash-separated, starting with the repository) and text; ``templates``
    has license and text and defaults to ``TEMPLATES``. Returns one row per file: doc_id, path, license,
    similarity, declared_in (the doc_id of the declaring file) and origin. The origin is 'header',
    'license_file', 'inherited' or 'none'; for 'none', license, similarity and declared_in are null.

    Every sentence and paragraph that could match a template is scored, regardless of position, as is the
    concatenation of those paragraphs (or the full text of a licence file). The most similar template is
    selected, with ties broken by earliest paragraph or sentence, then licence name, then smallest doc_id.
    Only one licence is therefore reported for a file that contains several. A licence file with no match gets
    'NOASSERTION', which is inherited like any other licence. A file with only an all-rights-reserved notice
    also gets 'NOASSERTION', unless it refers to a licence file.

    To detect notices embedded in other text, template-length windows of a passage are also scored. Templates
    shorter than the best full-passage match are skipped, so a brief mention cannot outrank a full licence
    text. Windows are taken only from passages that contain the template's version, and matches with the
    version rank above those without it. To exclude fragments such as the German word 'mit', a match must share
    the word 'license', three words, or all words with its template, unless it is an entire licence file.

    A null text declares no licence, and a null path inherits none. Null and duplicate ids are handled as
    in ``deduplicate_by_id``. Other columns are ignored, and empty input produces empty output.
    """
    if templates is None:
        templates = create_small_df(
            files.sparkSession, TEMPLATES, "license STRING, text STRING"
        )
    files = deduplicate_by_id(
        files.select(
            "doc_id", col("path").cast("string"), or_empty("text").alias("text")
        )
    )
    files = files.withColumn(
        "is_license_file", or_empty("path").rlike(_LICENSE_FILE_PATTERN)
    )
    index = _TemplateIndex(templates)
    matches = _find_best_matches(
        _extract_passages(files, index.cues(min_similarity)), index, min_similarity
    )

    license_name = coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE))
    declared_license = struct(
        license_name.alias("license"), "similarity", col("doc_id").alias("declared_in")
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = array_join(
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))), "/"
    )
    scanned_files = stage(
        files.drop("text")
        .join(matches, "doc_id", "left")
        .withColumns(
            {
                "own": when(license_name.isNotNull(), declared_license),
                "directory": directory,
            }
        )
        .drop("license", "similarity")
    )

    directory_counts = stage(scanned_files.groupBy("directory").count())
    inherited_licenses = _resolve_inherited_licenses(
        directory_counts, scanned_files.where("is_license_file")
    )
    origin = expr(
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END"""
    )
    return (
        HotKeys.counted(directory_counts, "directory", "count")
        .join(scanned_files, inherited_licenses)
        .withColumns({"finding": coalesce("own", "above"), "origin": origin})
        .select("doc_id", "path", "finding.*", "origin")
    )


def _extract_passages(files: DataFrame, keywords: list[str]) -> DataFrame:
    """Return each file's candidate passages as doc_id, is_license_file, passage (an index) and text."""

    def has_keyword(text: Column) -> Column:
        def any_term_matches(tokens: Column) -> Column:
            return exists(
                concat(tokens, _bigrams(tokens)), lambda term: term.isin(keywords)
            )

        # Bind the tokens through a single-element array to avoid re-tokenizing at each reference.
        return exists(array(_tokenize(text)), any_term_matches)

    notice = array_join("paragraphs", "\n")
    full_text = when(col("is_license_file"), col("text")).otherwise(notice)
    sentences = F.filter(split(notice, _SENTENCE_BREAK_PATTERN), has_keyword)
    passages = array_distinct(concat(array(full_text), "paragraphs", sentences))
    return (
        files.withColumn("text", lower("text"))
        .withColumn(
            "paragraphs", F.filter(split("text", _PARAGRAPH_BREAK_PATTERN), has_keyword)
        )
        .select(
            "doc_id",
            "is_license_file",
            posexplode(array_remove(passages, "")).alias("passage", "text"),
        )
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, keeping a version number such as 2.0 as one token."""
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[a-z]+|\d+(?:\.\d+)?"), 0)


def _bigrams(tokens: Column) -> Column:
    """Return the bigram starting at each token, with null for the last token."""
    return zip_with(
        tokens,
        F.slice(tokens, 2, size(tokens)),
        lambda left, right: concat(left, lit(" "), right),
    )


def _terms(texts: DataFrame) -> DataFrame:
    """Explode text into one row per unigram and bigram: term and its ``first`` and ``last`` token positions."""
    keys = [column for column in texts.columns if column != "text"]
    return (
        texts.withColumn("words", _tokenize(col("text")))
        .select(
            *keys,
            size("words").alias("n"),
            posexplode(concat("words", _bigrams(col("words"))))
        )
        .where("col IS NOT NULL")
        .selectExpr(
            *keys, "col AS term", "pos % n AS first", "pos % n + int(pos >= n) AS last"
        )
    )


def _compute_term_frequencies(terms: DataFrame, *keys: str) -> DataFrame:
    """Return the sublinear term frequency ``tf`` for each key and distinct term."""
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


class _TemplateIndex:
    """Inverted index of templates as L2-normalized TF-IDF vectors. Terms in fewer licences get higher weights."""

    def __init__(self, templates: DataFrame):
        distinct_templates = templates.select("license", "text").dropna().distinct()
        terms = stage(
            _terms(
                distinct_templates.withColumn("template", xxhash64("license", "text"))
            )
        )
        n_licenses, self._bytes = terms.selectExpr(
            "count(DISTINCT license)",
            "ifnull(sum(96 + octet_length(term || license)), 0)",
        ).first()
        self._weight = col("tf") * log((n_licenses + 1) / coalesce("n_using", lit(1)))
        self._usage = stage(
            terms.groupBy("term").agg(countDistinct("license").alias("n_using"))
        )

        template_window = Window.partitionBy("template")
        version = min_by(
            "term", when(col("term").rlike(r"^[\d.]+$"), col("first"))
        ).over(template_window)
        self._terms = terms.withColumns(
            {"n_words": F.max("last").over(template_window) + 1, "version": version}
        )
        term_stats = _compute_term_frequencies(
            self._terms, "license", "template", "n_words", "version"
        ).join(self._usage, "term")
        is_unigram = ~col("term").contains(" ")
        unigram_evidence = 1 / least(count_if(is_unigram).over(template_window), lit(3))
        evidence = (
            when(col("term").rlike(r"^licen\w*$"), 1.0)
            .when(is_unigram, unigram_evidence)
            .otherwise(0.0)
        )
        self._postings = stage(
            term_stats.select(
                "term",
                "license",
                "template",
                "n_words",
                evidence.alias("evidence"),
                (
                    self._weight / sqrt(F.sum(self._weight**2).over(template_window))
                ).alias("unit_weight"),
                expr("version IS NULL OR term = version").alias("has_version"),
            )
        )

    def cues(self, min_similarity: float) -> list[str]:
        """Return prefilter keywords, at least one of which occurs in every matching passage or window.

        Each template's short, low-weight terms, which are the most common in unrelated text, are pruned as long
        as they could not produce a match together. The pruning order only affects how much text is compared.
        """
        rarity = col("unit_weight") * length("term") ** 2
        is_long_word = col("term").rlike(r"^\w{7,}$")
        cumulative_window = Window.partitionBy("template").orderBy(
            is_long_word, rarity, "term"
        )
        upper_bound = F.round(
            sqrt(F.sum(col("unit_weight") ** 2).over(cumulative_window)), 6
        )
        could_match = (upper_bound >= min_similarity) & (
            F.sum("evidence").over(cumulative_window) >= 1
        )
        keywords = self._postings.withColumn("is_cue", could_match).where("is_cue")
        return [term for (term,) in keywords.select("term").distinct().collect()]

    def compare_passages(self, passages: DataFrame) -> DataFrame:
        """Return ``_compute_cosine_similarities`` rows for each passage and template that share a term."""
        keys = ["doc_id", "is_license_file", "passage"]
        terms = self._weigh(_terms(passages.repartition("doc_id")), keys)
        return _compute_cosine_similarities(
            terms, self._look_up(terms, self._postings, "term"), keys
        )

    def compare_windows(self, passages: DataFrame, candidates: DataFrame) -> DataFrame:
        """Score template-length token windows for ``candidates`` (doc_id, passage, template).

        A window is created at each offset that aligns a template bigram (or its only word) with the same term
        in the passage. Returns ``_compute_cosine_similarities`` rows with each window's start position.
        """
        passage_keys = ["doc_id", "passage"]
        terms = _terms(
            stage(passages.join(candidates, passage_keys, "left_semi")).repartition(
                "doc_id"
            )
        )
        anchor_terms = self._terms.where("last > first OR n_words = 1")
        anchor_terms = anchor_terms.selectExpr(
            "template", "term", "first AS offset", "n_words AS width"
        )
        windows = (
            self._look_up(candidates, anchor_terms, "template")
            .join(terms, [*passage_keys, "term"])
            .selectExpr(
                *passage_keys, "template AS laid", "first - offset AS start", "width"
            )
            .distinct()
        )
        keys = windows.columns
        positions = windows.withColumn(
            "first", explode(expr("sequence(start, start + width - 1)"))
        )
        window_terms = self._weigh(
            positions.join(terms, [*passage_keys, "first"]).where(
                "last < start + width"
            ),
            keys,
        )
        window_terms = stage(window_terms).withColumn(
            "entry", concat_ws(" ", "laid", "term")
        )
        postings = self._postings.withColumn(
            "entry", concat_ws(" ", "template", "term")
        ).drop("term")
        return _compute_cosine_similarities(
            window_terms, self._look_up(window_terms, postings, "entry"), keys
        ).drop("laid")

    def _weigh(self, terms: DataFrame, keys: list[str]) -> DataFrame:
        return self._look_up(
            _compute_term_frequencies(terms, *keys), self._usage, "term", "left"
        ).withColumn("weight", self._weight)

    def _look_up(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        return join_dimension(df, lookup_df, join_key, how, dimension_bytes=self._bytes)


def _compute_cosine_similarities(
    terms: DataFrame, matched_postings: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute cosine similarity per text and template from weighted ``terms`` and their ``matched_postings``.

    Also returns ``reach`` (the Cauchy-Schwarz upper bound on the similarity of any part of the text),
    ``is_fragment`` and ``has_version`` (whether the text contains the template's first number, if it has one).
    """
    norms = terms.groupBy(*keys).agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    return (
        matched_postings.groupBy(*keys, "license", "template", "n_words")
        .agg(
            F.sum(col("weight") * col("unit_weight")).alias("product"),
            F.round(sqrt(F.sum(col("unit_weight") ** 2)), 6).alias("reach"),
            (F.sum("evidence") < 1).alias("is_fragment"),
            F.max("has_version").alias("has_version"),
        )
        .join(norms, keys)
        .withColumn("similarity", F.round(col("product") / col("length"), 6))
        .drop("product", "length")
    )


def _find_best_matches(
    passages: DataFrame, index: _TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return the best match for each document as doc_id, license and similarity.

    The similarity comes from a full passage if one matches the selected licence.
    Windows are scored only where they could produce the best match.
    """
    passages = stage(passages)
    is_match = col("similarity") >= min_similarity
    is_notice = expr("NOT is_fragment OR is_license_file AND passage = 0")
    is_unknown = col("license") == UNKNOWN_LICENSE
    passage_scores = stage(
        index.compare_passages(passages).where(
            (col("reach") >= min_similarity) & is_notice
        )
    )

    top_score = F.max(struct("similarity", "n_words")).alias("to_beat")
    top_scores = (
        passage_scores.where(is_match & col("has_version") & ~is_unknown)
        .groupBy("doc_id")
        .agg(top_score)
    )
    candidates = passage_scores.where("has_version").join(top_scores, "doc_id", "left")
    candidates = candidates.where(
        "to_beat IS NULL OR reach > to_beat.similarity AND n_words >= to_beat.n_words"
    )
    window_scores = index.compare_windows(
        passages, stage(candidates.select("doc_id", "passage", "template"))
    )
    matches = passage_scores.unionByName(
        stage(window_scores), allowMissingColumns=True
    ).where(is_match & is_notice)

    license_refs = passages.where(
        col("text").contains("licen") | col("text").contains("copying")
    )
    license_refs = stage(
        license_refs.where(col("text").rlike(_LICENSE_REFERENCE_PATTERN)).select(
            "doc_id"
        )
    )
    matches = matches.where(~is_unknown).unionByName(
        matches.where(is_unknown).join(license_refs, "doc_id", "anti")
    )
    match_rank = struct(
        is_unknown, ~col("has_version"), -col("similarity"), col("start").isNotNull()
    )
    sort_key = struct(match_rank, "passage", "start", -col("n_words"), "license")
    match = struct("license", "similarity")
    best = min_by(match, sort_key)
    best_passage = min_by(match, when(col("start").isNull(), sort_key))
    selected_match = when(best_passage.license == best.license, best_passage).otherwise(
        best
    )
    return (
        matches.groupBy("doc_id")
        .agg(selected_match.alias("told"))
        .select("doc_id", "told.*")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return each directory with ``above``, the best licence file match in that directory or its nearest ancestor."""
    similarity = coalesce("own.similarity", lit(0.0))
    sort_key = struct(
        col("own.license") == UNKNOWN_LICENSE,
        -similarity,
        "own.license",
        "own.declared_in",
    )
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor")).agg(
        min_by("own", sort_key).alias("own")
    )
    path_parts = array_remove(split("directory", "/"), "")
    ancestors = (
        directories.where("directory IS NOT NULL")
        .select("directory", explode(sequence(lit(0), size(path_parts))).alias("depth"))
        .withColumn("ancestor", array_join(F.slice(path_parts, 1, col("depth")), "/"))
    )
    nearest_license = max_by("own", "depth").alias("above")
    return (
        salted_join(ancestors, directory_licenses, "ancestor", "inner")
        .groupBy("directory")
        .agg(nearest_license)
    )
