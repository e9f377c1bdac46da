"""Token alignment on small made-up texts, against tokenizing whole texts."""

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from shoplens.llm import alignment, tokens

TEXTS = ["The aligned tokens, aligned again.", "It's  a\ttest\n\n  12½ über-Straße!!  ", "漢字 ok 漢字", "", None, " ", "a ", "  b",
         "x\n y\r\n  z", "<|endoftext|> <s> </s>", "a▁b", "a b   c\x1c d\x00", "The The The end", "ab" * 40, "🙂 ́é é",
         "The aligned tokens, aligned again.", "again " * 300]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text_groups(text, a, b):
    """Groups of token ids of a text, from each tokenizer's ids of the whole text."""
    symbols = tokens._symbol_bytes()
    ids = {"a": a.encode(" " + text, add_special_tokens=False).ids, "b": b.encode(text)} if text else {"a": [], "b": []}
    spelled = {"a": [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids["a"]],
               "b": [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                     for i in ids["b"]]}
    if not text or any(b"".join(parts) != (" " + text).encode() for parts in spelled.values()):
        return []
    ends = {side: [sum(map(len, parts[:i + 1])) for i in range(len(parts))] for side, parts in spelled.items()}
    groups, start = [], 0
    for end in sorted(set(ends["a"]) & set(ends["b"])):
        groups.append(tuple([i for i, at in zip(ids[side], ends[side], strict=True) if start < at <= end] for side in "ab"))
        start = end
    return groups


def test_alignment_equals_tokenizing_whole_texts(spark):
    a_path, b_path = paths()
    a = tokenizers.Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=b_path)
    groups = [whole_text_groups(text, a, b) for text in TEXTS]
    links = [[(left[-1], right[-1]) for left, right in own] for own in groups]
    count = Counter(pair for own in links for pair in own)
    highest = {pair[1]: max(n for other, n in count.items() if other[1] == pair[1]) for pair in count}
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, pairs string, ids long")
    index = alignment.build_index(docs.repartition(3), a_path, b_path)
    for row in alignment.score_documents(index).collect():
        own = groups[row.doc_id]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        assert tuple(row) == (row.doc_id, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(own),
                              sum(count[p] == highest[p[1]] for p in links[row.doc_id]), sum(count[p] for p in links[row.doc_id]),
                              hashlib.sha256(text.encode()).hexdigest() if own else "")
    documents = Counter(pair for own in links for pair in set(own))
    assert {(r.a, r.b): (r.n_docs, r.n_links) for r in alignment.pair_counts(index).collect()} == {
        pair: (documents[pair], n) for pair, n in count.items()}


def test_alignment_of_odd_rows(spark):
    a_path, b_path = paths()
    rows = [(None, None), (None, "a b"), (1, ""), (1, "a b"), (1, "a b"), (2, "long " * 50_000)]
    found = alignment.score_documents(alignment.build_index(spark.createDataFrame(rows, "doc_id int, text string"), a_path, b_path))
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found.collect()) == [
        (0, 0, 0), (0, 2, 6), (1, 0, 0), (1, 2, 6), (1, 2, 6), (2, 50_001, 50_000 * 50_000 + 1)]
    empty = alignment.build_index(spark.createDataFrame([], "doc_id long, text string"), a_path, b_path)
    assert alignment.score_documents(empty).count() == 0
