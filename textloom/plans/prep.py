"""Data-preparation jobs: splits, vocabularies, tokens, packing, masks, feeds.

Each job takes a session and the folder of input tables and returns a
DataFrame; jobs whose purpose is a stored table also write it under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import binarize_label, words
from textloom.operators.encoding import encode_fixed_length as fix_length
from textloom.operators.encoding import fixed_length_waste as waste_by_split
from textloom.operators.joins import join_checked
from textloom.operators.masking import mask_summary as tally_masks
from textloom.operators.masking import mask_tokens
from textloom.operators.packing import chunk_provenance as chunk_rows
from textloom.operators.packing import pack_sequences, pack_summary as summarize_packing
from textloom.operators.splits import batch_plan as plan_batches
from textloom.operators.splits import epoch_order, exact_split
from textloom.operators.subwords import learn_subwords
from textloom.operators.tokenize import look_up_words
from textloom.operators.tokenize import tokenize_bpe as encode_bpe
from textloom.operators.tokenize import tokenize_words as encode_words
from textloom.operators.vocabulary import build_vocabulary, validate_vocabulary
from textloom.session import materialize as materialize_table
from textloom.session import output_dir, spread, store_epochs, table
from textloom.sources.tables import load_vocabulary, save_vocabulary

# Seeds of the two stages' holdouts (validation first, then test).
MLM_SEEDS = (42, 33)
CLF_SEEDS = (10, 9)
SHUFFLE_SEED = 7
MASK_SEED = 42
EPOCHS = 5
CHUNK_SIZE = 128
MAX_LEN = 256
TRAIN_BATCH, EVAL_BATCH = 32, 16
VOCAB_SIZE, MASK_ID = 8000, 7999

TWEET_COLS = ["sentiment", "ids", "date", "flag", "user", "text"]
# Order of the posts that share an id.
TWEET_TIES = ["text", "date", "flag", "user", "sentiment"]


def documents_split(spark: SparkSession, data_dir: str, seeds=MLM_SEEDS) -> DataFrame:
    """Documents with split and ord.

    Only the key goes through the split's two prefix-sum passes, and the
    narrow (doc_id, split, ord) result is written once to the shared folder,
    so every consumer (vocabulary, tokenizer) reuses it and the texts are
    joined back once instead of being sorted by the windows.
    """
    docs = table(spark, data_dir, "documents")
    keys = materialize_table(exact_split(docs.select("doc_id"), "doc_id", seeds), "document_split")
    return join_checked(docs, keys, "doc_id")


def tweets_split(spark: SparkSession, data_dir: str, seeds=CLF_SEEDS, materialize: bool = False,
                 ranked: bool = True) -> DataFrame:
    """Every post row with split and, if ``ranked``, ord (copies included).

    With ``materialize`` the result is written once to the shared folder,
    for jobs that read the split more than once.
    """
    tw = table(spark, data_dir, "tweets").select(*TWEET_COLS)
    s = exact_split(tw, "ids", seeds, tie_cols=TWEET_TIES, copies=True, ranked=ranked)
    return materialize_table(s, "tweet_split") if materialize else s


def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 68/20/12 split of the corpus by doc_id with seeds 42 then 33."""
    return documents_split(spark, data_dir).select("doc_id", "split", "ord")


def split_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier-stage split of every post row (copies included), seeds 10 then 9."""
    return tweets_split(spark, data_dir).select("ids", "sentiment", "text", "split", "ord")


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the masked-LM split and the classifier split of the corpus overlap."""
    a = documents_split(spark, data_dir, MLM_SEEDS).select("doc_id", F.col("split").alias("mlm_split"))
    b = documents_split(spark, data_dir, CLF_SEEDS).select("doc_id", F.col("split").alias("clf_split"))
    pairs = a.join(b, "doc_id").groupBy("mlm_split", "clf_split").agg(F.count(F.lit(1)).alias("docs"))
    sizes = b.groupBy("clf_split").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.join(sizes, "clf_split").select(
        "mlm_split", "clf_split", "docs", (F.lit(100.0) * F.col("docs") / F.col("_n")).alias("share")
    )


def shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch shuffled order and batch numbers of the training documents."""
    train = documents_split(spark, data_dir).filter(F.col("split") == "train").select("doc_id")
    return epoch_order(train, "doc_id", SHUFFLE_SEED, EPOCHS, TRAIN_BATCH).select("doc_id", "epoch", "ord", "batch_id")


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches per pass and last-batch size of each classifier split."""
    counts = table(spark, data_dir, "tweets").select(*TWEET_COLS)
    rows = exact_split(counts, "ids", CLF_SEEDS, tie_cols=TWEET_TIES, copies=True)
    per_split = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return plan_batches(per_split, {"train": TRAIN_BATCH, "val": EVAL_BATCH, "test": EVAL_BATCH})


def classifier_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and binary label of every post row (null text read as empty)."""
    tw = table(spark, data_dir, "tweets")
    return tw.select(
        "ids", "sentiment", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        binarize_label(F.col("sentiment")).alias("label"),
    )


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each binary label (null its own group) in each classifier split."""
    s = tweets_split(spark, data_dir).withColumn("label", binarize_label(F.col("sentiment")))
    g = s.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    tot = s.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    return g.join(tot, "split").select("split", "label", "rows", (F.lit(100.0) * F.col("rows") / F.col("_n")).alias("share"))


def duplicate_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts shared between classifier splits, per pair of splits.

    One aggregate by text collects which splits hold it and how many rows
    each, so the cost is one shuffle whatever the number of pairs.
    """
    s = tweets_split(spark, data_dir).filter(F.col("text").isNotNull() & (F.length("text") > 0))
    per = s.groupBy("text").agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "val").alias("val"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    pairs = [("train", "val"), ("train", "test"), ("val", "test")]
    aggs = []
    for a, b in pairs:
        both = (F.col(a) > 0) & (F.col(b) > 0)
        aggs.append(F.count_if(both).alias(f"s_{a}_{b}"))
        aggs.append(F.sum(F.when(both, F.col(b)).otherwise(F.lit(0))).alias(f"r_{a}_{b}"))
    tot = per.agg(*aggs)
    rows = [
        F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"),
                 F.col(f"s_{a}_{b}").cast("long").alias("shared_texts"),
                 F.coalesce(F.col(f"r_{a}_{b}"), F.lit(0)).cast("long").alias("rows_b"))
        for a, b in pairs
    ]
    return tot.select(F.inline(F.array(*rows)))


def vocabulary_from_documents(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> DataFrame:
    s = split if split is not None else documents_split(spark, data_dir)
    return build_vocabulary(s.filter(F.col("split") == "train"), "text")


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-mode token table from the training documents, stored for both stages."""
    vocab = vocabulary_from_documents(spark, data_dir)
    path = output_dir(spark, "vocabulary")
    save_vocabulary(vocab, path)
    return load_vocabulary(spark, path).select("token", "id", "count")


def subword_vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rules learnt from the training posts, stored with their token table for both stages."""
    posts = tweets_split(spark, data_dir, MLM_SEEDS, ranked=False).filter(F.col("split") == "train")
    vocab, merges = learn_subwords(posts, "text")
    path = output_dir(spark, "subword_vocabulary")
    save_vocabulary(vocab, f"{path}/vocab")
    save_vocabulary(merges, f"{path}/merges")
    return load_vocabulary(spark, f"{path}/merges")


def vocabulary_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six checks of the stored token table and merge rules before tokenizing."""
    return validate_vocabulary(table(spark, data_dir, "vocab"), table(spark, data_dir, "merges"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    s = documents_split(spark, data_dir)
    vocab = materialize_table(build_vocabulary(s.filter(F.col("split") == "train"), "text"), "vocabulary")
    return encode_words(s, "doc_id", "text", vocab, keep_cols=["split"])


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ids of every document under the training vocabulary."""
    t = tokenized_documents(spark, data_dir)
    return t.select("doc_id", "split", "input_ids", "attention_mask", F.size("input_ids").alias("n_tokens"))


def tokenize_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level subword ids of every post with the stored vocabulary and merges."""
    tw = table(spark, data_dir, "tweets")
    vocab = table(spark, data_dir, "vocab")
    merges = table(spark, data_dir, "merges")
    out = encode_bpe(tw, "ids", "text", vocab, merges, keep_cols=["sentiment"])
    return out.select("ids", "sentiment", "input_ids", "attention_mask", F.size("input_ids").alias("n_tokens"))


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tokenized row cut or padded to 256 ids with its attention mask."""
    rows = table(spark, data_dir, "token_rows")
    return fix_length(rows, "input_ids", MAX_LEN).select("row_id", "split", "input_ids", "attention_mask")


def tweet_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ids of the posts, of any length, with split and label."""
    s = tweets_split(spark, data_dir, materialize=True)
    s = s.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    s = s.withColumn("label", binarize_label(F.col("sentiment")))
    s = s.withColumn("_key", F.concat_ws(":", F.col("split"), F.col("ord")))
    vocab = materialize_table(build_vocabulary(s.filter(F.col("split") == "train"), "text"), "vocabulary")
    return look_up_words(s, "_key", "text", vocab, keep_cols=["ids", "split", "ord", "label"])


def tweet_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier examples of the posts in word mode (split, label, 256 ids)."""
    return fix_length(tweet_words(spark, data_dir), "input_ids", MAX_LEN)


def encode_tweets_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's 256-token example table built from the posts in word mode."""
    return tweet_examples(spark, data_dir).select("ids", "split", "ord", "input_ids", "attention_mask", "label")


def fixed_length_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncation and padding cost of 256-token encoding per split."""
    return waste_by_split(table(spark, data_dir, "token_rows"), "input_ids", MAX_LEN)


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = table(spark, data_dir, "token_rows")
    return pack_sequences(rows, "row_id", ("input_ids", "attention_mask"), CHUNK_SIZE, ("split",))


def pack_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """128-token chunks of each split's token stream, ids copied to labels."""
    c = packed_chunks(spark, data_dir)
    return c.select("split", "chunk_id", "input_ids", "attention_mask", F.col("input_ids").alias("labels"))


def chunk_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows and offsets that the tokens of each packed chunk came from."""
    return chunk_rows(table(spark, data_dir, "token_rows"), chunk_size=CHUNK_SIZE)


def pack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tokens, kept chunks and dropped remainder per split."""
    return summarize_packing(table(spark, data_dir, "token_rows"), "input_ids", CHUNK_SIZE, "split")


def minimum_slice_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, tokens, 128-token chunks and remainder per split of the corpus.

    Word-mode token counts (words plus the two markers) do not depend on
    the vocabulary, so each document is reduced to its id and token count
    in the scan, and only that narrow table is split.
    """
    docs = spread(table(spark, data_dir, "documents"))
    counted = docs.select("doc_id", (F.size(words(F.col("text"))) + 2).cast("long").alias("doc_tokens"))
    s = exact_split(counted, "doc_id", MLM_SEEDS)
    g = s.groupBy("split").agg(F.count(F.lit(1)).alias("documents"), F.sum("doc_tokens").alias("tokens"))
    return g.select(
        "split", "documents", F.col("tokens").cast("long"),
        F.floor(F.col("tokens") / CHUNK_SIZE).cast("long").alias("chunks"),
        (F.col("tokens") % CHUNK_SIZE).cast("long").alias("dropped"),
    )


def masked_chunks(spark: SparkSession, data_dir: str, epoch=0, keep_draws: bool = False) -> DataFrame:
    c = packed_chunks(spark, data_dir)
    return mask_tokens(c, MASK_SEED, epoch, VOCAB_SIZE, MASK_ID, keep_draws=keep_draws)


def mask_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed chunks with 15% of ordinary tokens corrupted (seed 42, epoch 0)."""
    return masked_chunks(spark, data_dir).select("split", "chunk_id", "input_ids", "attention_mask", "labels")


def mask_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split tally of the masking rate and the 80/10/10 action mix."""
    return tally_masks(masked_chunks(spark, data_dir, keep_draws=True), "split")


def mlm_training_feed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    train = materialize_table(packed_chunks(spark, data_dir).filter(F.col("split") == "train"), "train_chunks")
    ordered = epoch_order(train, "chunk_id", SHUFFLE_SEED, EPOCHS, TRAIN_BATCH)
    masked = mask_tokens(ordered, MASK_SEED, F.col("epoch"), VOCAB_SIZE, MASK_ID)
    return masked.select("chunk_id", "epoch", "ord", "batch_id", "input_ids", "attention_mask", "labels")


def mlm_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train chunks masked afresh per epoch, shuffled into batches of 32, stored by epoch."""
    feed = mlm_training_feed_frame(spark, data_dir)
    return store_epochs(feed, output_dir(spark, "mlm_training_feed")).select("chunk_id", "epoch", "ord", "batch_id", "input_ids", "attention_mask", "labels")


def mlm_eval_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test chunks masked once (epoch 0) in batches of 16."""
    ev = masked_chunks(spark, data_dir).filter(F.col("split").isin("val", "test"))
    return ev.select(
        "split", "chunk_id", F.floor(F.col("chunk_id") / EVAL_BATCH).cast("long").alias("batch_id"),
        "input_ids", "attention_mask", "labels",
    )


def classifier_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 256-token train examples shuffled per epoch into batches of 32, stored by epoch."""
    ex = tweet_words(spark, data_dir).filter((F.col("split") == "train") & F.col("label").isNotNull())
    ex = materialize_table(ex.select("ord", "label", "input_ids"), "train_examples")
    # Rows are padded after they have moved.
    feed = fix_length(epoch_order(ex, "ord", SHUFFLE_SEED, EPOCHS, TRAIN_BATCH, ord_name="pos"), "input_ids", MAX_LEN)
    return store_epochs(feed, output_dir(spark, "classifier_training_feed")).select("ord", "epoch", "pos", "batch_id", "input_ids", "attention_mask", "label")
