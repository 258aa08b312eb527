"""Encoding, token counts, secrets, quality rules and fingerprints against plain Python versions."""

import collections
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from hazardlake.llm import byte_bpe, order_minhash, quality_rules, secret_scan, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pairs(df, *cols):
    return [tuple(r) for r in df.select("text", *cols).collect()]


def test_encoding_equals_the_library_and_decodes_back(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.build_vocabulary(ranks)
    got = odd_docs.withColumn("ids", byte_bpe.encode(F.col("text"), vocabulary)).withColumn("back", byte_bpe.decode(F.col("ids"), vocabulary))
    for text, ids, back in pairs(got, "ids", "back"):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert back.decode() == (text or "")


def test_piece_counts_equal_greedy_word_pieces(odd_docs):
    pieces = ("a", "ab", "abc", "##b", "##bcd", "##c", "##d", "same", "##e", "te", "##xt", "h", "##r", "now", "w", "##o", "x", "##x", "##xx")
    library = Tokenizer(models.WordPiece({p: i for i, p in enumerate(("[UNK]",) + pieces)}, unk_token="[UNK]", max_input_chars_per_word=10**6))
    counter = token_counts.PieceCounter(pieces)
    words = ["abcd", "abce", "abbcd", "zz", "same", "text", "here", "xxxxx", "abcdabcd", "abcbcd", "a", "now"]
    assert [counter.count(w) for w in words] == [len(library.encode(w).ids) for w in words]
    for text, n in pairs(odd_docs.withColumn("n", token_counts.count_tokens(F.col("text"), pieces)), "n"):
        assert n == sum(counter.count(w) for w in re.findall(token_counts.SPLIT_PATTERN, text or ""))


def test_trigram_queries():
    assert secret_scan.trigram_query(r"AKIA[A-Z0-9]+") == [[["aki", "kia"]]]
    assert secret_scan.trigram_query(r"(cat|dogs)+x") == []
    assert secret_scan.trigram_query(r"(cat|dogs)=[0-9]") == [[["at=", "cat"], ["dog", "gs=", "ogs"]]]
    assert secret_scan.trigram_query(r"[0-9a-f]{32,}+") == []


def test_secrets_are_found_and_masked(spark, odd_docs, no_docs):
    # Made-up credentials.
    texts = ["é password = 'hunter2hunter2' end", "TOKEN: token: abcdefgh", "secret=ab secret=abcdefgh12", "AKIA" + "A" * 12 + " AKIAB",
             "token=" + "0af1" * 10, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs)
    got = {r["row"]["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found.collect()}
    assert got == {0: [("assign", 2, 28)], 1: [], 2: [("assign", 10, 27)], 3: [("access", 0, 16)], 4: [("assign", 0, 46), ("hex", 6, 46)], 5: [], 6: []}
    masked = dict(found.select("row.doc_id", secret_scan.redact(F.col("row.text"), F.col("secrets"))).collect())
    assert masked[0] == "é [secret]' end" and masked[4] == "[secret]" and masked[1] == texts[1] and masked[5] is None
    assert secret_scan.find_secrets(odd_docs).count() == odd_docs.count()
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_texts_with_very_many_secrets(spark):
    """Made-up credentials, thousands in one text."""
    text = "é token=abcdefgh12 " * 5_000
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    r = found.select(F.size("secrets"), F.element_at("secrets", -1)["start"], secret_scan.redact(F.col("row.text"), F.col("secrets"))).collect()[0]
    assert tuple(r) == (5_000, 19 * 4_999 + 2, "é [secret] " * 5_000)


def test_rule_statistics_equal_a_plain_count(spark, odd_docs, no_docs):
    repeated = "a b c d e f g h i " * 3 + "\nline\nline\n\n# $ x"
    docs = odd_docs.select("text").union(spark.createDataFrame([(repeated,), ("the cat and dog " + " ".join(map(str, range(100, 130))),)], "text string"))
    for text, n, repeats, lines, kept in pairs(quality_rules.apply_rules(docs), "n_words", "n_repeat_words", "n_dup_lines", "kept"):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        filled = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (n, repeats, lines) == (len(words), len(covered), len(filled) - len(set(filled)))
        assert kept == (text or "").startswith("the cat")
    assert quality_rules.apply_rules(no_docs).count() == 0


def test_fingerprints_follow_order(spark, odd_docs):
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(words), " ".join(words[:570] + ["new"] * 30), " ".join(words[300:] + words[:300]), " ".join(f"v{i}" for i in range(600))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("f", order_minhash.fingerprint(F.col("text")))
    prints = dict(pairs(docs, "f"))
    pair = spark.createDataFrame([(prints[texts[0]], prints[t]) for t in texts], "a array<long>, b array<long>")
    same, edited, moved, other = [r[0] for r in pair.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1.0 and edited > 0.6 and other == 0.0
    assert 0.2 < moved < edited  # the same set of k-mers, in another order
    odd = pairs(odd_docs.withColumn("f", order_minhash.fingerprint(F.col("text"))), "f")
    assert all(f for _, f in odd) and odd[-1] == odd[-2]
