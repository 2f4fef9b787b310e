"""Queries that run each operator with its production settings on the tables in a directory.

Large output values are reported as digests. The ``*_SQL`` constants are DuckDB reference queries
for the results that SQL can express; the tests compare them with the Spark output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.byte_bpe import decode_documents, encode_documents, pack_little_endian
from botsieve.llm.exact_dedup import find_exact_duplicates
from botsieve.llm.jaccard_join import JaccardJoin
from botsieve.llm.kernels.text_encoder import WordEncoder
from botsieve.llm.line_dedup import BLOCK_ELEMENTS, drop_site_boilerplate, html_to_lines
from botsieve.llm.lm_scoring import score_documents
from botsieve.llm.mixing import mix_sources, count_word_tokens
from botsieve.llm.quality import fit_quality_model, evaluate_quality
from botsieve.llm.substring_dedup import remove_repeated_passages
from botsieve.llm.tables import read_documents, read_pages, read_trusted_ids
from botsieve.llm.token_counts import count_tokens
from botsieve.llm.token_shards import write_token_shards
from botsieve.llm.vocabularies import read_pieces, tokenizer_file
from botsieve.workspace import materialize, new_folder_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    ranks_file = tokenizer_file(BYTE_RANKS_FILE)
    encoded = encode_documents(read_documents(spark, data_dir), ranks_file)
    # The explode is an optimizer barrier: without it, Spark re-encodes for each use of token_ids.
    encoded_once = encoded.select(
        "doc_id", F.explode(F.array("token_ids")).alias("token_ids")
    )
    return decode_documents(encoded_once, ranks_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(pack_little_endian("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    pieces = read_pieces(tokenizer_file(PIECES_FILE))
    token_counts = count_tokens(read_documents(spark, data_dir), pieces)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


EXACT_DEDUP_SQL = r"""
    WITH stripped AS (
        SELECT doc_id, length(coalesce(text, '')) AS size,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    SELECT doc_id,
        first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size,
        doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM stripped"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


SIMILARITY_COMPONENTS_SQL = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 3, 2)),
            lambda i: array_to_string(w[i : i + 4], ' '))) AS shingle
        FROM split WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.size + b.size - common)),
    reached(doc_id, target) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality, using those labeled good and non-toxic as the trusted set."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word spans that occur more than once and return a digest of the remainder."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
    runs AS (
        SELECT doc_id, unnest(range(1, len(w) - 33)) AS place, unnest(list_transform(
            range(1, len(w) - 33), lambda i: array_to_string(w[i : i + 34], ' '))) AS run
        FROM split),
    repeated AS (SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
    words AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM split),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a subword model, holding out about one in seven from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    pieces = read_pieces(tokenizer_file(PIECES_FILE))
    return score_documents(read_documents(spark, data_dir), pieces, held_out)


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ID shards, then read back each document's offset, token count and checksum."""
    encoder = WordEncoder(tokenizer_file(WORD_TOKENIZER_FILE))
    docs = read_documents(spark, data_dir)
    output_dir = new_folder_path(spark, "token-shards")
    shards = write_token_shards(docs, output_dir, encoder, END_OF_DOCUMENT_ID)
    return shards.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each web page and remove its site's boilerplate lines."""
    pages = read_pages(spark, data_dir).select(
        "page_id", "url", html_to_lines("html").alias("text")
    )
    return drop_site_boilerplate(pages).drop("url")


SITE_CONTENT_SQL = rf"""
    WITH visible AS (
        SELECT page_id, lower(regexp_extract(url, '//([^/?#:]+)', 1)) AS host, coalesce(html, '')
            .regexp_replace('(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g')
            .regexp_replace('(?i)</?({BLOCK_ELEMENTS})\b[^<>]*>', chr(10), 'g')
            .regexp_replace('(?i)<[a-z/!?][^<>]*>', '', 'g')
            .regexp_extract_all('\S([^\n]*\S)?') AS lines
        FROM pages),
    seen AS (
        SELECT host, count(*) OVER (PARTITION BY host) AS total,
            unnest(list_distinct(lines)) AS line
        FROM visible WHERE host <> ''),
    frequent AS (
        SELECT host, line FROM seen GROUP BY host, line, total
        HAVING count(*) >= 3 AND 100 * count(*) > total),
    judged AS (
        SELECT *, list_filter(lines, lambda l: list_contains(common, l) IS NOT TRUE) AS kept
        FROM visible
        LEFT JOIN (SELECT host, list(line) AS common FROM frequent GROUP BY host) USING (host))
    SELECT page_id, nullif(host, '') AS host, len(lines) AS n_lines,
        len(lines) - len(kept) AS n_dropped, array_to_string(kept, chr(10)) AS text
    FROM judged"""


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temperature-sampled mix the size of the corpus, with more balanced sources."""
    token_counts = read_documents(spark, data_dir).select(
        "doc_id", "source", count_word_tokens(spark, "text").alias("n_tokens")
    )
    return mix_sources(materialize(token_counts), F.col("n_tokens"))
