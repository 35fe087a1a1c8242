import hashlib
import re

from starmart.llm import fill_in_middle as fim


def expected(doc_id, text):
    """The documented rule, on one text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


TEXTS = ["", None, "one", "Árbol 3 años, <fin>", "has <S> inside", "<P", "line\r\nline\n\n", "日本語 text 👍 x", "a" * 100_000,
         "long words and ñ " * 20_000, "<<M <P S> ab" * 50]


def test_output_and_restored_text_follow_the_rule(spark):
    rows = [(i * 7 + j, t, "x") for i, t in enumerate(TEXTS) for j in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    pieces = fim.fill_in_middle(docs)
    found = {r[:5]: r[5:] for r in map(tuple, fim.restore_and_digest(pieces).collect())}
    wanted = {e[:5]: (sha(e[5]), sha(t)) for e, t in ((expected(i, t), t) for i, t, _ in rows)}
    assert found == wanted
    texts = {}
    for r in pieces.orderBy("doc_id", "position").collect():
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.piece
        assert len(r.piece.encode()) <= fim.PIECE_BYTES + 10 or set(r.piece) <= set("<PSM>a")
    assert texts == {i: expected(i, t)[5] for i, t, _ in rows}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same text here"), (1, "same text here"), (1, "other"), (None, "x y"), (None, None)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.restored_sha256) for r in fim.restore_and_digest(fim.fill_in_middle(docs)).collect())
    assert found == sorted([(1, sha("same text here"))] * 2 + [(1, sha("other")), (0, sha("x y")), (0, sha(""))])
    assert fim.restore_and_digest(fim.fill_in_middle(docs.limit(0))).count() == 0
