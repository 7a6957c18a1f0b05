"""The corpus operators over the stored tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import centroids, decontaminate, language, language_model, pieces, pii, quality, sharding, simhash, token_files, toxicity, url_filter, whitening
from changeflow.llm.durable import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fifth of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).select("doc_id", "fingerprint", "component_id")


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the fifth that the model never learned from marked."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.add_toxicity(docs, learned_toxicity(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and disguised personal data of every document: counts and places."""
    found = pii.add_pii_spans(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "pii")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("pii", lambda s: s["plain"])
    counts = [F.size(F.array_compact(F.transform(plain, lambda s: F.when(s["kind"] == kind, 1)))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("pii")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or with other numbers, names and units."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    decoded = pieces.decode_pieces(encoded, model)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it is fit for training."""
    texts = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = quality.add_measures(texts)
    rules = quality.RULES
    judged = measured.withColumn("broken", quality.first_broken(rules, quality.ordered_rules(measured, rules)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("broken").isNull()).alias("kept"), "broken")


#: Addresses that are left out of the corpus, and exceptions from them.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address and those of its aliases."""
    return url_filter.judge_pages(table(spark, folder, "pages"), PAGE_RULES)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document lies."""
    path = new_folder(spark, "token-files")
    token_files.store_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document fit their neighbours, by a network trained on all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = language_model.learn_vocabulary(docs)
    scored = language_model.add_pseudo_likelihood(docs, vocabulary, language_model.train_network(docs, vocabulary))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "per_token")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page from its text, markup, address and host."""
    return language.identify_languages(table(spark, folder, "pages"), language.train_languages(table(spark, folder, "documents")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffle over eight shards whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.deal_to_shards(docs, ["doc_id"], shards=8, seed=11)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, after five rounds over all of them."""
    kept = centroids.usable(table(spark, folder, "embeddings"), "embedding", 64).select("vec_id", "embedding")
    found = centroids.fit_centroids(kept, "embedding", "vec_id", count=40, rounds=5, salt=2)
    clustered = centroids.add_clusters(kept, "embedding", found).select("vec_id", "cluster", "distance")
    inertia = {r.cluster: r.inertia for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.tolist()]
    facts = [(number, inertia.get(number), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight uncorrelated components of every embedding."""
    kept = whitening.usable(table(spark, folder, "embeddings"), "embedding").select("vec_id", "embedding")
    model = whitening.fit_whitening(kept, "embedding", components=8, offset=100_000)
    turned = whitening.add_whitened(kept, "embedding", model).select("vec_id", "deviation", "whitened")
    error = whitening.identity_error(turned, len(model.explained))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    parts = turned.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
