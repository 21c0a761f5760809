"""Predefined corpus jobs, each taking a SparkSession and a data directory."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.llm.licenses import scan_licenses
from wordwash.llm.line_dedup import drop_repeated_lines
from wordwash.llm.mixing import ANY, mix
from wordwash.llm.near_duplicates import near_duplicate_groups
from wordwash.llm.neighbours import NeighbourIndex
from wordwash.llm.packing import cut_pieces, pack
from wordwash.llm.quality import fit_quality, score_quality
from wordwash.llm.sharding import assign_shards
from wordwash.llm.tokens import token_count
from wordwash.llm.url_rules import judge_urls
from wordwash.operators.execution import temporary_tables
from wordwash.sources.tables import read_texts, table_path

SHARD_BYTES = 16 << 20

# Training mixture configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src12", "src13", "src14", "src15"),
    "reference": ("src16", "src17", "src18", "src19"),
}
MIXTURE_WEIGHTS = {
    ("web",): 6,
    ("books",): 2,
    ("reference",): 2,
    (ANY, "en"): 10,
    (ANY, "de"): 4,
    (ANY, "fr"): 3,
    (ANY, "es"): 3,
}
MIXTURE_SHARE = 0.8
MIXTURE_EPOCHS = 2

# Site rules take precedence. If none matches, URLs with a spam or tracking keyword are blocked.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, partitioned across all cores even if it is a single small file."""
    return read_texts(spark, data_dir, "documents")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def domain_of(source: Column) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    domain_cases = (
        F.when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def build_training_mixture(docs: DataFrame) -> DataFrame:
    """Mix documents by domain, language and source, counting one EOS token per document."""
    levels = [domain_of(F.col("source")), "lang", "source"]
    num_tokens = token_count("text") + 1
    return mix(
        docs,
        levels,
        MIXTURE_WEIGHTS,
        num_tokens,
        share=MIXTURE_SHARE,
        max_epochs=MIXTURE_EPOCHS,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    return pack(cut_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into sequences of at most 1,024 tokens."""
    return build_packing_manifest(read_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by 4-word shingle Jaccard similarity >= 0.8; flag the first of each as kept."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), width=4, similarity=0.8
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, 1 + greatest(len(words) - 3, least(len(words), 1))),
        lambda i: array_to_string(words[i : i + 3], ' '))) AS shingles
    FROM worded),
uses AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM uses a JOIN uses b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard of at most 16 MiB of text."""
    sharded = assign_shards(read(spark, data_dir, "documents"), SHARD_BYTES)
    return sharded.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "oversized"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "length(text) AS before"
    )
    chars_removed = F.coalesce(F.col("before") - F.length("text"), F.lit(0))
    return (
        drop_repeated_lines(docs)
        .withColumn("chars_removed", chars_removed)
        .drop("before")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per occurrence of a document."""
    domain = domain_of(F.col("source")).alias("domain")
    mixture = build_training_mixture(read_documents(spark, data_dir))
    return mixture.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, read(spark, data_dir, "labels").filter(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read(spark, data_dir, "embeddings")
    with temporary_tables(spark) as materialize_temp:
        index = NeighbourIndex.build(vectors, keep=materialize_temp)
        return index.search(vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. ``pattern`` is the deciding rule; ``rule`` is set for site rules."""
    rules = pa.table(
        {
            "pattern": [*SITE_RULES, *(f"*^{word}^" for word in BLOCKED_WORDS)],
            "action": [*SITE_RULES.values(), *["block"] * len(BLOCKED_WORDS)],
            "priority": [1] * len(SITE_RULES) + [0] * len(BLOCKED_WORDS),
        }
    )
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    verdicts = judge_urls(pages, spark.createDataFrame(rules)).withColumnRenamed(
        "rule", "pattern"
    )
    site_rule = F.when(F.col("pattern").isin(*SITE_RULES), F.col("pattern"))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://[^?#]*([^#]*)', 1) AS query
    FROM pages),
sites AS (
    SELECT rule, action, split_part(rule, '/', 1) AS site, regexp_extract(rule, '/.*') AS folder
    FROM (VALUES {", ".join(map(repr, SITE_RULES.items()))}) AS listed (rule, action)),
judged AS (
    SELECT page_id, host, path,
        (SELECT max_by(rule, length(rule)) FROM sites
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)) AS rule,
        (SELECT word FROM (SELECT unnest({list(BLOCKED_WORDS)}) AS word)
         WHERE list_contains(regexp_split_to_array(host || path || query, '[^A-Za-z0-9]'), word)
         ORDER BY length(word) DESC, word DESC LIMIT 1) AS word
    FROM parts)
SELECT page_id, host, path, rule,
    coalesce(action, if(word IS NULL, 'allow', 'block')) AS verdict,
    coalesce(rule, '*^' || word || '^') AS pattern
FROM judged LEFT JOIN sites USING (rule)
"""
