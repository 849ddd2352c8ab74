"""Predefined queries that run the operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.bpe import LexiconCodec
from monthcast.llm.chat import ChatTemplate
from monthcast.llm.digests import compute_conversation_digests, ids_crc32, ids_sha256
from monthcast.llm.language_model import LanguageModel
from monthcast.llm.lexicon_learning import learn_lexicon
from monthcast.llm.packing import split_into_pieces, pack_pieces
from monthcast.llm.simhash import find_near_duplicate_groups
from monthcast.llm.sketch import (
    Sketcher,
    format_fingerprint,
    containment,
    jaccard_similarity,
)
from monthcast.llm.substrings import find_repeats
from monthcast.llm.token_store import TokenStore
from monthcast.llm.tokenizer import TokenizerFile
from monthcast.llm.top_k import quantize, top_k
from monthcast.llm.toxicity import TOXICITY_THRESHOLD, Lexicon
from monthcast.llm.words import normalize_whitespace
from monthcast.sources.dataset import Dataset
from monthcast.storage import make_work_folder_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
TOXICITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    documents = Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    codec = LexiconCodec.compile(
        documents, TokenizerFile.named(spark, WORD_TOKENIZER_FILE)
    )
    return codec.decode(codec.encode(documents)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Dataset(spark, data_dir).table("documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_edit_similarity(versions: DataFrame) -> DataFrame:
    """Estimate the sketch similarity of each ``text`` to its ``edited`` version and to the unrelated ``next_text``."""
    sketched = Sketcher().with_fingerprints(
        versions, own="text", of_edited="edited", of_next="next_text"
    )
    original_sketch = F.col("own")
    edited_sketch = F.col("of_edited")
    next_sketch = F.col("of_next")
    return sketched.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        format_fingerprint(original_sketch).alias("fingerprint"),
        format_fingerprint(edited_sketch).alias("edited_fingerprint"),
        jaccard_similarity(original_sketch, edited_sketch).alias("near_edited"),
        jaccard_similarity(original_sketch, next_sketch).alias("near_next"),
        containment(original_sketch, edited_sketch).alias("contained_in_edited"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by quantized inner product for every 50th embedding, excluding self-matches."""
    vectors = quantize(Dataset(spark, data_dir).table("embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def build_document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and split them into pieces that fit a training sequence."""
    tokenizer = TokenizerFile.named(documents.sparkSession, BYTE_TOKENIZER_FILE)
    return split_into_pieces(
        documents, tokenizer, capacity=SEQUENCE_LENGTH, end_id=EOS_TOKEN_ID
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = build_document_pieces(Dataset(spark, data_dir).table("documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_LENGTH,
    )


def learn_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels outside the test fold."""
    dataset = Dataset(spark, data_dir)
    return learn_lexicon(
        dataset.table("documents"),
        dataset.table("labels").filter(~_is_in_fold(TOXICITY_TEST_FOLD)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored = learn_toxicity_lexicon(spark, data_dir).score(
        Dataset(spark, data_dir).table("documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and compute a digest of the remaining text."""
    repeats = find_repeats(Dataset(spark, data_dir).table("documents"))
    kept_digest = F.sha2(normalize_whitespace(F.col("kept")), 256).alias("kept_sha256")
    return repeats.select("doc_id", "n_words", "n_removed", kept_digest)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and the text its loss mask selects."""
    template = ChatTemplate(
        TokenizerFile.named(turns.sparkSession, BYTE_TOKENIZER_FILE)
    )
    return compute_conversation_digests(template.read_back(template.format(turns)))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram base model and HMM fit on the training folds."""
    documents = Dataset(spark, data_dir).table("documents")
    held_out = _is_in_fold(LANGUAGE_TEST_FOLD)
    model = LanguageModel.train(documents.filter(~held_out))
    train_tokens = (
        F.lit(model.vocabulary.value.total).cast("long").alias("train_tokens")
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tokens to ORC, read them back, and return each document's stream offset and token id checksum."""
    documents = Dataset(spark, data_dir).table("documents")
    tokenizer = TokenizerFile.named(spark, WORD_TOKENIZER_FILE)
    store = TokenStore(make_work_folder_path(spark, "tokens")).write(
        documents, tokenizer, end_id=EOS_TOKEN_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32(spark, "ids").alias("ids_crc32")
    )


def _is_in_fold(fold: int) -> Column:
    """Check membership in one of five folds, assigned by the CRC32 of ``doc_id``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
