"""Predefined jobs over a data directory. Each applies one operator to a full table and summarises its output."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.alignment import align_tokens, with_link_support
from epitally.llm.capture_index import build_capture_index, find_captures
from epitally.llm.classifier_chain import ClassifierChain
from epitally.llm.decontamination import mark_contamination
from epitally.llm.jaccard import find_near_duplicate_groups
from epitally.llm.lines import drop_shared_lines
from epitally.llm.main_text import extract_main_text, train_extractor
from epitally.llm.packing import tokenise_and_split, pack_pieces
from epitally.llm.page_links import extract_html_links
from epitally.llm.substrings import remove_repeated_substrings
from epitally.llm.token_counts import token_count, with_prefix_counts
from epitally.llm.toxicity import score_toxicity, train_toxicity
from epitally.llm.training_pages import generate_synthetic_pages
from epitally.llm.url_filter import apply_url_rules, build_rule_table
from epitally.llm.vector_search import build_index, search_index
from epitally.llm.warc import read_records, resolve_revisits, write_archives
from epitally.llm.words import WHITESPACE
from epitally.sources.folders import new_scratch_path
from epitally.sources.tables import materialise, read_table

TOXIC_ABOVE = 0.5
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in repeated 35-word windows, and hash the remaining words."""
    cleaned = remove_repeated_substrings(_read_texts(spark, data_dir), window=35)
    normalised_text = F.regexp_replace(
        F.btrim("text", F.lit(WHITESPACE)), r"\s{2,}|[\t-\r]", " "
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _kept_text_digest(normalised_text)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th embedding, quantised to steps of 1/256."""
    quantise_sql = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantise_sql} AS vector"
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return search_index(build_index(vectors), queries, k=5, skip_own=True)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = F.col("toxicity.toxic")
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_chain(spark, data_dir)
    )
    return scored.select(
        "doc_id", (score > TOXIC_ABOVE).alias("toxic"), score.alias("toxic_probability")
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the ``labels`` table to predict ``junk`` first and then ``toxic``."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    return train_toxicity(_read_texts(spark, data_dir), labels, ["junk", "toxic"])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    return with_prefix_counts(_read_texts(spark, data_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count().cast("long").alias("n_tokens"),
        (token_count() > CONTEXT_TOKENS).alias("over_limit"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the most similar item."""
    return mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using an extractor trained only on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_extractor(generate_synthetic_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into context-length sequences and return the position of each document piece."""
    return build_packing_plan(_read_texts(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed document pieces, with their token ids replaced by a checksum."""
    pieces = tokenise_and_split(docs, PACKING_TOKENIZER, CONTEXT_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that also appear in an earlier document, and hash the remaining text."""
    cleaned = drop_shared_lines(
        _read_texts(spark, data_dir), min_documents=2, min_length=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _kept_text_digest(F.col("text"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC files in a new directory, read each back by URL, and summarise the records."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = out_dir or new_scratch_path(spark)
    build_capture_index(
        write_archives(pages, archive_dir, datetime.now(UTC), min_revisit_bytes=1000),
        archive_dir,
    )
    records = read_records(find_captures(pages, archive_dir), archive_dir)
    digests = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    summaries = materialise(records.withColumns(digests).drop("payload", "url"))
    return resolve_revisits(summaries, list(digests)).select(
        "page_id", *digests, "record_type", "refers_to"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's alignment between two tokenizers and the corpus frequency of its token id pairs."""
    aligned = align_tokens(
        _read_texts(spark, data_dir), *ALIGNED_TOKENIZERS, with_tokens=False
    )
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("IF(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return with_link_support(hashed).select("doc_id", *count_columns, "groups_sha256")


def classify_pages(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Determine whether each page is allowed, based on URL rules, crawl redirects and links declared in the pages."""
    links = (
        extract_html_links(pages)
        .select("source", "target")
        .union(redirects.select("source", "target"))
    )
    rules = build_rule_table(pages.sparkSession, ALLOWED_URLS, BLOCKED_URLS)
    return apply_url_rules(pages.select("page_id", "url"), rules, links).drop("url")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _kept_text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias("kept_sha256")
