import pickle

import numpy as np
import pyarrow as pa

from paperlake.functions.topic_mixtures import improve, pack, settled_mixtures, term_shares, topic_prior

K, TERMS = 3, 40


def _documents(sizes: list[int]) -> tuple[list[list[dict]], np.ndarray]:
    rng = np.random.default_rng(0)
    docs = [[{"term": int(t), "weight": float(rng.integers(1, 9))} for t in np.sort(rng.choice(TERMS, n, replace=False))] for n in sizes]
    plain = np.zeros((len(docs), TERMS))
    for row, doc in zip(plain, docs, strict=True):
        for entry in doc:
            row[entry["term"]] = entry["weight"]
    return docs, plain


def _entries(docs: list[list[dict]]) -> pa.Array:
    return pa.array(docs, pa.list_(pa.struct([("term", pa.int32()), ("weight", pa.float64())])))


def test_rounds_over_blocks_equal_products_of_whole_matrices():
    """Documents of any size in any order, with ones that have no term of the vocabulary between them."""
    docs, plain = _documents([5, 0, 40, 1, 5, 12, 0, *[7] * 300])
    batch = pa.record_batch([pa.array(range(len(docs)), pa.int64()), _entries(docs)], ["key", "entries"])
    blocks = [pickle.loads(row.as_py()) for packed in pack(iter([batch]), K, TERMS) for row in packed["block"]]
    sizes = np.count_nonzero(plain, axis=1)
    plain = plain[np.argsort(sizes, kind="stable")][np.count_nonzero(sizes == 0):]
    mixtures, counts = blocks[0][-1], blocks[-1]
    assert np.allclose(mixtures.sum(axis=1), plain.sum(axis=1)) and np.allclose(counts.sum(axis=0), plain.sum(axis=0))
    for _ in range(3):
        shares, prior = term_shares(counts), mixtures + topic_prior(K)
        ratios = plain / (prior @ shares)
        mixtures, counts = prior * (ratios @ shares.T), shares * (prior.T @ ratios)
        blocks = list(improve(iter(blocks), shares))
        assert np.allclose(blocks[0][-1], mixtures) and np.allclose(blocks[-1], counts)


def test_a_document_has_the_same_mixture_alone_and_among_others():
    docs, _ = _documents([5, 0, 40, 1, 5, 12, *[7] * 300])
    shares = term_shares(np.random.default_rng(1).random((K, TERMS)))
    together = settled_mixtures(_entries(docs), shares).to_pylist()
    assert np.allclose(together[1], 1 / K)
    for i in (0, 2, 3, 4, 5, 6, 150, 305):
        assert settled_mixtures(_entries([docs[i]]), shares).to_pylist() == [together[i]]
