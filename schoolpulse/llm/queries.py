"""Predefined corpus jobs. Each takes ``(spark, folder)`` and processes one full table from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm import chat, decontamination, packing, simhash, toxicity, warc
from schoolpulse.llm.frames import join_findings
from schoolpulse.llm.passages import find_repeated_passages
from schoolpulse.llm.quality_classifier import extract_text_features, fit_quality_model
from schoolpulse.llm.quality_rules import COUNTS, evaluate_quality
from schoolpulse.llm.spans import SPANS, count_covered_words, without_spans
from schoolpulse.llm.words import WHITESPACE_CLASS
from schoolpulse.session import new_scratch_folder

# English seed words for each abuse category. They are only used to categorise examples already
# labelled toxic; toxicity itself is learned from the labels, in any language.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "destroy", "hurt", "kill", "murder", "shoot", "stab"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output."""
    text = F.col("text")
    parts = chat.format_conversations(turns).select(
        "conv_id",
        "part",
        F.length(text).alias("chars"),
        chat.parse_turns(text, F.col("continued_role")).alias("turns"),
        F.array_join(chat.extract_trained_texts(text, F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    # Hashing is sequential, so unlike the formatter this needs each conversation in a single row.
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "turns", "trained"))).alias(
            "parts"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    parsed = F.flatten("parts.turns")
    loss_text = F.array_join("parts.trained", "")
    lines = F.transform(
        parsed, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size(parsed).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token sequences."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), keep_ids=False
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC)
    )
    metadata_cols = {
        "page_id": F.col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long"),
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.base32_sha1(F.col("payload")),
    }
    return warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), metadata_cols
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Fit a chain that predicts the seeded categories, then ``toxic`` from those and the words."""
    examples = toxicity.sample_labelled_examples(docs, labels, ["toxic"])
    categorised = toxicity.with_seeded_categories(examples, "toxic", CATEGORY_SEEDS)
    return toxicity.fit_chain(categorised, [*CATEGORY_SEEDS, "toxic"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probabilities and filter result."""
    docs = read_table(spark, folder, "documents")
    chain = toxicity_chain(docs, read_table(spark, folder, "labels"))
    score = F.col("scores.toxic")
    return docs.select(
        "doc_id", chain.probabilities(F.col("text")).alias("scores")
    ).select(
        "doc_id",
        *(F.col("scores")[name].alias(f"p_{name}") for name in CATEGORY_SEEDS),
        score.alias("score"),
        (score > 0.5).alias("toxic"),
        (score <= 0.5).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    evaluated = evaluate_quality(read_table(spark, folder, "documents"))
    perplexity_cols = ("log_perplexity", "lower_bound", "upper_bound")
    return evaluated.select("doc_id", *COUNTS, "base_failed", "kept", *perplexity_cols)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's benchmark overlap by matched words and matched benchmark items."""
    shards = decontamination.index_corpus(read_table(spark, folder, "documents"))
    matches = decontamination.find_benchmark_matches(
        shards, read_table(spark, folder, "benchmark")
    )
    return decontamination.summarize_contamination(shards, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning the text and the removed word spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.coalesce("spans", F.array().cast(SPANS))
    return join_findings(docs, find_repeated_passages(docs)).select(
        "row.doc_id",
        without_spans(F.col("row.text"), F.col("spans"), WHITESPACE_CLASS).alias(
            "text"
        ),
        count_covered_words(spans).alias("removed_words"),
        spans.alias("removed_spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability. A third of the ids are held out of training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    features = extract_text_features(read_table(spark, folder, "documents"))
    positive_ids = (
        read_table(spark, folder, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    unlabelled = features.filter(~held_out)
    model = fit_quality_model(
        unlabelled.join(positive_ids, "doc_id", "left_semi"), unlabelled
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
