"""Detect licences by TF-IDF template matching, then resolve inheritance through directories.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc_nulls_last,
    exists,
    explode,
    floor,
    greatest,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
)

from milepost.llm.frames import as_struct
from milepost.llm.license_templates import PROPRIETARY, TEMPLATES
from milepost.operators.joins import broadcast_if_small, join_summary
from milepost.sources.folders import discard, materialize

MIN_SIMILARITY = 0.8
MAX_TEMPLATE_CHARS = 5_000_000
UNRECOGNISED = "NOASSERTION"

_TERM = r"[a-z0-9\p{L}]+(?:\.[0-9]+)?"
# Paragraph, line and sentence delimiters. A notice can be any of these units, or the whole text.
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"\n|(?<=[.!?])\s")
# A notice can also be a run of consecutive parts. A part ends at a line with no words (blank or
# only a comment marker), or where a sentence ends at the end of a line.
_PART_DELIMITER = r"\n[^\p{L}0-9]*\n|[.!?][^\p{L}0-9\n.!?]*\n"
_LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:[-_][^.]*)?(?:\.(?:txt|md|rst|lesser))?$"
)
_RESULT_COLUMNS = ("license", "similarity", "origin", "license_path")

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Replace ``text`` in each ``repository, path, text`` row with the applicable licence.

    ``origin`` is "own" if the file contains a notice anywhere. Otherwise it is "inherited" if the
    file's directory or an ancestor in the same repository has a licence file such as LICENSE or
    COPYING (the nearest applies), and "none" if not. ``license`` is the template name,
    ``similarity`` the cosine similarity, and ``license_path`` the file that matched; all are null
    for "none". An unmatched licence file is NOASSERTION and still overrides those in ancestor
    directories. Licence files in the same directory are ranked by highest similarity, then by path.

    Null texts are treated as empty. Files with a null repository or path neither inherit nor
    propagate a licence. All rows are preserved, including duplicates. Other columns pass through
    unless they share a name with one of the four output columns.
    """
    matches = match_texts(files, templates, min_similarity)
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE)
    parent_dirs = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    directory_key = concat(array(col("repository").cast("string")), parent_dirs)
    file_metadata = files.select(
        as_struct(files.drop("text", *_RESULT_COLUMNS).columns).alias("row"),
        when(col("repository").isNotNull(), directory_key).alias("directory"),
        is_license_file.alias("is_license_file"),
        _digest().alias("digest"),
    )
    name = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    own_match = struct(
        name.alias("license"), "similarity", col("row.path").alias("license_path")
    )
    scanned_files = materialize(
        file_metadata.join(broadcast_if_small(matches), "digest", "left").select(
            "row",
            "directory",
            "is_license_file",
            when(name.isNotNull(), own_match).alias("own"),
        ),
        "licence-files",
    )
    discard(matches)
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        _with_inherited_license(scanned_files)
        .withColumn("found", coalesce("own", "inherited"))
        .select("row.*", "found.*", origin.alias("origin"))
    )


def _with_inherited_license(scanned_files: DataFrame) -> DataFrame:
    """Add the nearest licence file's match, expanding ancestors only once per directory."""
    sort_key = struct(
        -coalesce("own.similarity", lit(0)), "own.license_path", "own.license"
    )
    declared_licenses = (
        scanned_files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("declared"))
    )
    nearest_licenses = (
        scanned_files.filter(col("directory").isNotNull())
        .groupBy("directory")
        .agg(count("*").alias("n_files"))
        .withColumn("depth", explode(sequence(lit(1), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
        .join(declared_licenses, "ancestor")
        .groupBy("directory", "n_files")
        .agg(max_by("declared", "depth").alias("inherited"))
    )
    nearest_licenses = materialize(nearest_licenses, "licence-directories")
    return join_summary(
        scanned_files, nearest_licenses, ["directory"], "n_files", how="left"
    )


def match_texts(
    texts: DataFrame, templates: Templates, min_similarity: float
) -> DataFrame:
    """Return ``digest, license, similarity`` for each distinct text with a matching passage.

    The term weight is (1 + ln tf) (1 + ln((1 + n) / (1 + df))), with df counted over all n rows.
    Each passage is matched to its most similar template. Within a text, licence grants rank above
    a bare "all rights reserved"; ties are broken by highest matched weight, then by licence name.
    Runs of paragraphs also count as passages. If a run ranks first and the whole text matches the
    same licence, the text is treated as a copy of that licence and gets the whole-text similarity.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates are broadcast, and exceed {MAX_TEMPLATE_CHARS} characters"
        )
    doc_freqs = materialize(
        texts.select(explode(array_distinct(_extract_terms("text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df")),
        "term-frequencies",
    )
    idf = 1 + log((1 + texts.count()) / (1 + coalesce("df", lit(0))))
    tfidf = _sublinear_tf(col("tf")) * idf
    vectors = _template_vectors(texts, templates, doc_freqs, tfidf)

    anchors = _select_anchor_terms(vectors, min_similarity)
    candidate_texts = materialize(
        texts.filter(_has_anchor(_extract_terms("text"), anchors))
        .select(_digest().alias("digest"), "text")
        .dropDuplicates(["digest"]),
        "anchored-texts",
    )
    passages = materialize(_candidate_passages(candidate_texts, anchors), "passages")
    term_weights = (
        passages.select("passage", explode("terms").alias("term"))
        .groupBy("passage", "term")
        .agg(count("*").alias("tf"))
        .join(doc_freqs, "term")
        .select("passage", "term", tfidf.alias("weight"))
    )
    norms = term_weights.groupBy("passage").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    dot_products = (
        term_weights.join(broadcast(vectors), "term")
        .groupBy("passage", "template", "license", "template_norm")
        .agg(F.sum(col("weight") * col("unit_weight")).alias("product"))
        .join(norms, "passage")
    )
    passage_matches = passages.join(
        _best_template_matches(dot_products, ["passage"], min_similarity), "passage"
    )

    candidate_templates = materialize(
        _candidate_templates(candidate_texts, vectors, min_similarity),
        "reachable-templates",
    )
    deltas = materialize(
        _run_weight_deltas(
            candidate_texts,
            candidate_templates,
            anchors,
            doc_freqs.withColumn("rarity", idf),
        ),
        "run-steps",
    )
    dot_products = _run_dot_products(deltas, candidate_templates, vectors)
    run_matches = _best_template_matches(
        dot_products, ["digest", "first", "last"], min_similarity
    )

    matched_weight = F.round(col("best.similarity") * col("best.template_norm"), 6)
    is_proprietary = col("best.license") == PROPRIETARY
    sort_key = struct(is_proprietary, -matched_weight, "best.license", "is_run")
    is_copy = col("best.is_run") & (col("whole.license") == col("best.license"))
    similarity = when(is_copy, col("whole.similarity")).otherwise(
        col("best.similarity")
    )
    matches = materialize(
        passage_matches.select("digest", "best", "is_whole", lit(False).alias("is_run"))
        .union(run_matches.select("digest", "best", lit(False), lit(True)))
        .groupBy("digest")
        .agg(
            min_by(struct("best.license", "best.similarity", "is_run"), sort_key).alias(
                "best"
            ),
            F.max(when(col("is_whole"), col("best"))).alias("whole"),
        )
        .select("digest", "best.license", similarity.alias("similarity")),
        "licence-matches",
    )
    discard(doc_freqs, vectors, candidate_texts, passages, candidate_templates, deltas)
    return matches


def _best_template_matches(
    dot_products: DataFrame, passage_keys: list[str], min_similarity: float
) -> DataFrame:
    """Return the ``best`` template per passage, dropping matches below ``min_similarity``."""
    sort_key = struct(-col("similarity"), "license")
    return (
        dot_products.withColumn("similarity", F.round(col("product") / col("norm"), 9))
        .filter(col("similarity") >= min_similarity)
        .groupBy(*passage_keys)
        .agg(
            min_by(struct("license", "similarity", "template_norm"), sort_key).alias(
                "best"
            )
        )
    )


def _template_vectors(
    texts: DataFrame, templates: Templates, doc_freqs: DataFrame, tfidf: Column
) -> DataFrame:
    """Build sparse TF-IDF unit vectors for the templates, with one row per template and term."""
    template_array = array(*(struct(lit(name), lit(text)) for name, text in templates))
    norm = sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("template")))
    term_counts = (
        texts.sparkSession.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "entry"))
        .select(
            "template",
            col("entry.col1").alias("license"),
            explode(_extract_terms("entry.col2")),
        )
        .groupBy("template", "license", col("col").alias("term"))
        .agg(count("*").alias("tf"))
    )
    matched_freqs = doc_freqs.join(
        broadcast(term_counts.select("term")), "term", "left_semi"
    )
    vectors = (
        term_counts.join(broadcast(matched_freqs), "term", "left")
        .withColumn("weight", tfidf)
        .withColumn("template_norm", norm)
        .withColumn("n_words", F.sum("tf").over(Window.partitionBy("template")))
        .withColumn("unit_weight", col("weight") / col("template_norm"))
    )
    return materialize(vectors.drop("weight", "tf"), "licence-templates")


def _select_anchor_terms(vectors: DataFrame, min_similarity: float) -> list[str]:
    """Select enough of each template's rarest terms that any match must contain at least one."""
    frequency_window = Window.partitionBy("template").orderBy(
        desc_nulls_last("df"), "term"
    )
    upper_bound = sqrt(F.sum(F.pow("unit_weight", 2)).over(frequency_window))
    anchors = vectors.withColumn("reach", upper_bound).filter(
        col("reach") >= min_similarity - 1e-6
    )
    return sorted({row.term for row in anchors.select("term").collect()})


def _has_anchor(terms: Column, anchors: list[str]) -> Column:
    return exists(terms, lambda term: term.isin(anchors))


def _candidate_passages(texts: DataFrame, anchors: list[str]) -> DataFrame:
    """Return passages containing an anchor term. No others can match, so the filter is lossless."""
    splits = [split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS]
    passages = transform(array_distinct(concat(array("text"), *splits)), _extract_terms)
    candidates = F.filter(passages, lambda terms: _has_anchor(terms, anchors))
    return (
        texts.select("digest", posexplode(candidates).alias("place", "terms"))
        .select("digest", "terms", (col("place") == 0).alias("is_whole"))
        .withColumn("passage", monotonically_increasing_id())
    )


def _candidate_templates(
    texts: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return, per text, the templates with enough term overlap for a passage to possibly match.

    ``span`` is the word count at which a copy of a template, padded with equally rare words, falls
    below ``min_similarity``.
    """
    span = ceil(try_divide("n_words", lit(min_similarity**2)))
    return (
        texts.select(
            "digest", explode(array_distinct(_extract_terms("text"))).alias("term")
        )
        .join(broadcast(vectors), "term")
        .groupBy("digest", "template", "n_words")
        .agg(sqrt(F.sum(F.pow("unit_weight", 2))).alias("reach"))
        .filter(col("reach") >= min_similarity - 1e-6)
        .groupBy("digest")
        .agg(collect_list("template").alias("templates"), F.max(span).alias("span"))
    )


def _run_weight_deltas(
    texts: DataFrame,
    candidate_templates: DataFrame,
    anchors: list[str],
    term_idfs: DataFrame,
) -> DataFrame:
    """Compute each term's weight and squared-weight deltas when part ``last`` extends a run.

    A run has up to ``span`` words between its ``first`` and ``last`` parts, so it can cover a
    template regardless of paragraph breaks. Cumulative sums of the deltas give the weights of
    every run without building the runs explicitly.
    """
    part_terms = F.filter(
        transform(split("text", _PART_DELIMITER), _extract_terms), lambda t: size(t) > 0
    )
    part_window = Window.partitionBy("digest").orderBy("last")
    parts = (
        texts.join(broadcast_if_small(candidate_templates), "digest")
        .select("digest", "span", posexplode(part_terms).alias("last", "terms"))
        .withColumn("offset", F.sum(size("terms")).over(part_window) - size("terms"))
        .withColumn("stretch", floor(col("offset") / col("span")))
    )
    # Bin the range join by word offset so the number of pairs grows linearly with text length.
    max_offset = col("offset") + size("terms") + col("span")
    run_starts = parts.select(
        "digest",
        col("last").alias("first"),
        max_offset.alias("limit"),
        explode(sequence("stretch", floor(max_offset / col("span")))).alias("stretch"),
    )
    run_window = Window.partitionBy("digest", "first")
    tf = F.sum("count").over(
        Window.partitionBy("digest", "first", "term").orderBy("last")
    )
    weight = _sublinear_tf(col("tf")) * col("rarity")
    prev_weight = _sublinear_tf(col("tf") - col("count")) * col("rarity")
    return (
        parts.withColumn("has_anchor", _has_anchor(col("terms"), anchors))
        .join(run_starts, ["digest", "stretch"])
        .filter((col("first") <= col("last")) & (col("offset") <= col("limit")))
        .withColumn("meets_anchor", F.max("has_anchor").over(run_window))
        .filter("meets_anchor")
        .select("digest", "first", "last", explode("terms").alias("term"))
        .groupBy("digest", "first", "last", "term")
        .count()
        .withColumn("tf", tf)
        .join(term_idfs, "term")
        .withColumns(
            {
                "gain": weight - prev_weight,
                "square_gain": weight * weight - prev_weight * prev_weight,
            }
        )
        .select("digest", "first", "last", "term", "gain", "square_gain")
    )


def _run_dot_products(
    deltas: DataFrame, candidate_templates: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute each run's ``norm`` and its dot ``product`` with every candidate template."""
    run_keys = ["digest", "first", "last"]
    product_deltas = (
        deltas.join(broadcast_if_small(candidate_templates), "digest")
        .join(broadcast(vectors), "term")
        .filter(array_contains("templates", col("template")))
        .groupBy(*run_keys, "template")
        .agg(F.sum(col("gain") * col("unit_weight")).alias("gain"))
    )
    template_metadata = vectors.select(
        "template", "license", "template_norm"
    ).distinct()
    cumulative_window = Window.partitionBy("digest", "first", "template").orderBy(
        "last"
    )
    return (
        deltas.groupBy(*run_keys)
        .agg(F.sum("square_gain").alias("square_gain"))
        .join(broadcast_if_small(candidate_templates), "digest")
        .select(*run_keys, "square_gain", explode("templates").alias("template"))
        .join(product_deltas, [*run_keys, "template"], "left")
        .select(
            *run_keys,
            "template",
            F.sum("gain").over(cumulative_window).alias("product"),
            sqrt(F.sum("square_gain").over(cumulative_window)).alias("norm"),
        )
        .join(broadcast(template_metadata), "template")
    )


def _sublinear_tf(tf: Column) -> Column:
    return when(tf > 0, 1 + log(tf)).otherwise(0.0)


def _extract_terms(text: str | Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def _digest() -> Column:
    return unhex(sha2("text", 256))
