"""Queries that run each operator with production settings on a folder of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). A ``blocklist``
(host) is optional.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.text import or_blank
from shortlist.llm import (
    credentials,
    importance,
    quality_rules,
    simhash,
    toxicity,
    url_filter,
)
from shortlist.llm.byte_bpe import ByteBpe
from shortlist.llm.divergence import source_divergence
from shortlist.llm.main_text import with_main_text
from shortlist.llm.manifest import DIGEST_FIELDS, Manifest, leaf_digest, sibling_digests
from shortlist.llm.packing import pack_documents
from shortlist.llm.postorder_log import root_from_proof
from shortlist.llm.radix_dedup import with_duplicate_groups
from shortlist.llm.samples import join_labelled_texts, clean_labels
from shortlist.llm.tasks import use_small_batches
from shortlist.llm.text_cnn import TextCnn
from shortlist.llm.token_cache import resolve_tokenizer_path
from shortlist.llm.vector_search import VectorIndex, quantize_embeddings
from shortlist.session import materialize, repartition_small_input
from shortlist.sources.files import Folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)
# Hostname or page keywords that indicate adult, gambling, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "poker",
    "pills",
    "ads",
    "spam",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table. Also calls ``use_small_batches``, since every query starts here."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text, returning digests for auditing both directions."""
    bpe = ByteBpe(spark, resolve_tokenizer_path(RANKS_FILE))
    encoded = bpe.with_round_trip(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = read_table(spark, folder, "documents")
    rules = quality_rules.learn_quality_rules(
        documents, read_table(spark, folder, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = quality_rules.with_quality_verdicts(
        repartition_small_input(documents), rules
    )
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"))
    return VectorIndex.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def importance_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents resembling those labelled high quality, at the positive label rate."""
    documents = read_table(spark, folder, "documents")
    labels = clean_labels(read_table(spark, folder, "labels"), "quality")
    n_labelled, n_positive = labels.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    target = join_labelled_texts(
        documents, labels.filter(F.col("label") == 1), n_positive
    )
    ratios = importance.log_ratios(
        *map(importance.ngram_counts, (target, repartition_small_input(documents)))
    )
    sample_size = round(
        documents.count() * (n_positive / n_labelled if n_labelled else 1)
    )
    return importance.gumbel_top_k(
        importance.with_log_weights(repartition_small_input(documents), ratios),
        sample_size,
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, folder, "documents")).drop(
        "packed_ids"
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(
        documents, resolve_tokenizer_path(TOKENIZER_FILE), window=1024, end_id=0
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "packed_ids",
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_clusters(
        repartition_small_input(read_table(spark, folder, "documents"))
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = with_main_text(
        repartition_small_input(read_table(spark, folder, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence secrets, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    strong_kinds = credentials.STRONG_KIND_NAMES
    return credentials.find_secrets(
        repartition_small_input(read_table(spark, folder, "documents"))
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def build_toxicity_model(
    spark: SparkSession, folder: str
) -> tuple[TextCnn, DataFrame, DataFrame]:
    """Train a toxicity model and return it with the calibration labels and out-of-fold scores."""
    eligible_labels = read_table(spark, folder, "labels").filter(
        ~toxicity.is_held_out()
    )
    training, calibration = toxicity.split_labels(eligible_labels)
    documents = read_table(spark, folder, "documents")
    model, out_of_fold = toxicity.train_toxicity_model(documents, training)
    return model, calibration, out_of_fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document and classify it with both the default and per-language thresholds."""
    model, calibration, out_of_fold = build_toxicity_model(spark, folder)
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    scored = toxicity.with_toxicity_scores(documents, model).select(
        "doc_id", "lang", "score"
    )
    scored = materialize(scored)
    thresholds = toxicity.calibrate_thresholds(scored, calibration, out_of_fold)
    return toxicity.with_toxicity_verdicts(scored, thresholds).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def load_host_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Load the blocklist table, or derive one from hostname and page keywords if it is missing."""
    if Folder(spark, f"{folder}/blocklist.parquet").exists():
        return read_table(spark, folder, "blocklist").select("host")
    pages = read_table(spark, folder, "pages")
    by_name = url_filter.blocklist_by_host_name(pages, UNWANTED_HOST_WORDS)
    by_content = url_filter.blocklist_by_content(pages, UNWANTED_HOST_WORDS)
    return materialize(by_name.union(by_content).distinct())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to ``load_host_blocklist``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.with_url_verdicts(
        pages, rules, load_host_blocklist(spark, folder)
    ).drop("url")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    digest = F.sha2(or_blank("text"), 256).alias("text_sha256")
    documents = repartition_small_input(read_table(spark, folder, "documents")).select(
        "doc_id", "text", digest
    )
    groups = with_duplicate_groups(documents)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus's Merkle manifest and verify each document against its inclusion proof.

    To demonstrate tamper detection, about one in seven documents is verified with ``n_chars``
    incremented by one. All other columns describe the unmodified corpus.
    """
    incremented = F.col("n_chars").cast("decimal(20, 0)") + 1
    n_chars = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, incremented)
    fields = [
        n_chars.otherwise(F.col(name)) if name == "n_chars" else name
        for name in DIGEST_FIELDS
    ]
    documents = read_table(spark, folder, "documents")
    proofs = Manifest.build(
        documents, notes={"presented": leaf_digest(fields)}
    ).proofs()
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(sibling_digests("proof"), ""), 256).alias("proof_sha256"),
        root_from_proof("notes.presented", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source divergence per language and each source's overrepresented terms."""
    return source_divergence(read_table(spark, folder, "documents"))
