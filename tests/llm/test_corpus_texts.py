"""Operators on single texts: pages, personal data, quality counts and chat.
All pages, addresses, numbers and conversations here are made up."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlens.llm import chat, page_text, quality_rules
from starlens.llm.personal_data import find_personal_data, mask_personal_data, personal_data_job

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int"

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now, today.</div>
<article><h1>Fish &amp; chips</h1><p><b>First&#33; line
 goes on.<br><p>Sec<i>ond</i> one, longer than the first.</p><aside>Aside</aside></article>
<div class="comments"><p>Nice, thanks.</p></div><footer>&copy; me</footer></body></html>"""


def test_article_text():
    assert page_text.main_text(PAGE) == "Fish & chips First! line goes on. Second one, longer than the first."


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("<nav>Menu</nav>", ""),
    ("plain words", "plain words"), ("<article>a < b", "a < b"),
    ("<div id=menu>M</div><div><p>One, two.</p><p>Three.</p></div>", "One, two. Three."),
])
def test_odd_pages(source, text):
    assert page_text.main_text(source) == text


def test_text_in_several_parts_of_a_page():
    one, two, three = (f"Part {w} tells, in a full sentence, what happened on the day. It ends here."
                       for w in ("one", "two", "three"))
    more = "<ul><li><a href=x>More</a></li><li><a href=y>Archive</a></li></ul>"
    page = (f"<body><div class=x1>{more}</div><main><h1>Day</h1><article><p>{one}</p><ul><li>Rain</li></ul></article>"
            f"<div>{more}</div><article><h2>Later</h2><p>{two}</p></article><p>{three}</p></main>"
            f"<div class=x2>{more}</div></body>")
    assert page_text.main_text(page) == f"Day {one} Rain Later {two} {three}"
    assert page_text.main_text(f"<article><p>{one}</p><div>{more}</div></article>") == one
    assert page_text.main_text(f"<article><p>{one}</p></article><article><p>{two * 50}</p></article>") \
        == f"{one} {two * 50}"


def test_extract_pages_keeps_every_row(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract_pages(df).collect()
    assert sorted(r.n_chars for r in got) == [0, 68, 68]
    assert page_text.extract_pages(df.limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
                for i, c in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits),
                    "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind, m[0]))
    return sorted(found)


TEXTS = [
    None, "", "😀 write a.b@c-d.example or a@b@c.de%f@g.hi.", "x@y", "1.2.3.4.5.6.7.8 and 1.2.3.256",
    "000255.1.1.1", "4539 1488 0343 6467 and 4539-1488-0343-6467", "45391488034364671234567 12",
    "+1 (555) 010-0199. +44 20", "+49 30 1234567890123456", "a" * 50_000, "1 " * 20_000, "7" * 50_000,
    "tel +1 555 010 0199 0 4539148803436467",
]


def test_identifiers_match_plain_search(spark):
    df = spark.createDataFrame([(i, t, "en", "s", 0, i) for i, t in enumerate(TEXTS)], DOCS)
    for r in find_personal_data(df).collect():
        assert [tuple(b) for b in r.base] == plain_spans(TEXTS[r.row.doc_id]), r.row.doc_id


def test_stored_report_of_identifiers(spark, tmp_path):
    df = spark.createDataFrame([(i, t, "en", "s", 0, i) for i, t in enumerate(TEXTS)], DOCS)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal_data_job(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        spans = plain_spans(TEXTS[r.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind, _ in spans)
        assert r.spans == joined and r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == kind for s in spans) for kind in PLAIN]


def test_revealing_word_is_removed(spark):
    rows = [(i, f"{w} zorblax {v} mail q@r.example {v}{w} end", "en", "s", 0, 0)
            for i, (w, v) in enumerate(zip("abcdef", "uvwxyz"))]
    rows += [(100 + i, f"plain text with mail number {i} end", "en", "s", 0, 0) for i in range(60)]
    rows.append((7, None, None, None, None, None))
    df = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in mask_personal_data(spark, df, "").collect()}
    assert len(got) == len(rows) and list(got[0].asDict()) == df.columns
    assert got[0].text == "a [...] u mail [EMAIL] ua end" and got[0].n_chars == len(got[0].text)
    assert got[100].text == "plain text with mail number 0 end" and got[7].text is None
    assert mask_personal_data(spark, df.limit(0), "").count() == 0


def test_revealing_name_far_from_a_value_and_in_repeated_passages(spark):
    far = " ".join(["plain text goes on"] * 60)
    rows = [(i, f"Zorblax {far} write to q@r.example", "en", "s", 0, 0) for i in range(20)]
    rows += [(100 + i, f"{far} number {i}, write to us", "en", "s", 0, 0) for i in range(300)]
    got = {r.doc_id: r.text for r in mask_personal_data(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    assert all(got[i] == f"[...] {far} write to [EMAIL]" for i in range(20))
    assert got[100] == rows[20][1]


def test_quality_counts_and_cutoffs():
    text = "A b c A b c d\nx\n \nx\nA! #|"
    s = quality_rules.text_stats([text, None, "", "a a a a"]).to_dict("records")
    assert s[0] == {"n_words": 11, "word_chars": 13, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6,
                    "n_marks": 1, "n_capitals": 3, "n_lines": 4}
    assert set(s[1].values()) == {0} and s[1] == s[2] and s[3]["n_repeat_words"] == 4
    assert quality_rules.binomial_tail(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    assert quality_rules.binomial_tail(2, 3, 0.5) == pytest.approx(7 / 8)
    assert quality_rules.binomial_tail(90, 100, 0.5) == pytest.approx(1.0)


def test_all_rules_together_keep_the_limit():
    # Good documents that each rule alone would reject at 0.9%, none twice.
    n = 20_000
    rows = [("en", rule, passed, count) for rule in quality_rules.RULES
            for passed, count in ((3, int(0.009 * n)), (13, n - int(0.009 * n)))]
    counts = pd.DataFrame(rows, columns=["stratum", "rule", "passed", "n"])
    chosen = quality_rules.choose_cutoffs(counts, max_rejected=0.02)
    assert set(chosen.values()) == {3}
    assert set(quality_rules.choose_cutoffs(counts, max_rejected=0.06).values()) == {13}


def test_bad_documents_go_and_good_ones_stay(spark, tmp_path):
    good = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, good(i), "en", "s", 0, 0) for i in range(2000)]
    rows += [(3000 + i, " ".join(f"w{i}x{k}##" for k in range(60)), "en", "s", 0, 0) for i in range(5)]
    rows += [(4000, None, None, None, None, None), (4001, "short", "en", "s", 5, 0)]
    df = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([(i, 1, 0) for i in range(2000)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality_rules.drop_low_quality(spark, df, str(tmp_path))
    assert kept.schema == df.schema
    assert sorted(r.doc_id for r in kept.collect()) == list(range(2000))
    labels = spark.read.parquet(str(tmp_path / "labels.parquet"))
    judged = quality_rules.judge_documents(df, labels)
    assert judged.where("kept").count() == 2000 and judged.where("base_failed").count() == 2
    assert quality_rules.judge_documents(df, labels.limit(0)).where("kept").count() == 2005


def plain_counts(text):
    """Counts of one text by plain loops, in the order of the stored report."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(bool(line.strip(" \t\n\x0b\x0c\r")) and line in lines[:i] for i, line in enumerate(lines))
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(repeated))


def test_stored_quality_report(spark, tmp_path):
    texts = [None, "", " \n \n", "a b c a b c", "😀 é\u00a0x\n😀 é\u00a0x\n\n\n#<b>|", "one two three\n" * 30,
             " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49)),
             " ".join(f"w{i % 40}" for i in range(60)), "x\x0by\x85z\u2028q\rx\x0by"]
    df = spark.createDataFrame([(i, t, "en", "s", 0, i) for i, t in enumerate(texts)], DOCS)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = quality_rules.judge_documents_job(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, r.doc_id
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed)


def test_turns_survive_formatting():
    turns = [("user", r"\### Assistant: </turn> ok <turn x>"), ("a>b\\", "\\"), (None, None),
             ("assistant", "</turn>\n<turn user>\\<\\turn"), ("assistant", "")]
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == [(r or "", t or "") for r, t in turns]
    assert [chat.unescape(text[a:b]) for a, b in spans] == [turns[3][1], ""]


def test_branches_of_a_reply_tree(spark):
    rows = [(1, 1, None, 1.0, "user", "q"), (1, 2, 1, 5.0, "assistant", "good"), (1, 3, 1, 1.0, "assistant", "bad"),
            (1, 4, 2, None, "user", "more"), (2, 1, 99, None, "user", "orphan")]
    df = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    every = {(r.tree, r.leaf): chat.read_turns(r.text) for r in chat.format_branches(df).collect()}
    assert {k: [t for _, t in v] for k, v in every.items()} == {
        (1, 4): ["q", "good", "more"], (1, 3): ["q", "bad"], (2, 1): ["orphan"]}
    assert {(r.tree, r.leaf) for r in chat.format_branches(df, 1).collect()} == {(1, 4), (2, 1)}
    circle = spark.createDataFrame([(1, 1, 2, 0.0, "", ""), (1, 2, 1, 0.0, "", "")], df.schema)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ValueError):
        patch.setattr(chat, "MOST_DOUBLINGS", 3)
        chat.format_branches(circle)


def test_conversations_keep_repeated_and_null_rows(spark):
    rows = [(5, t, "user" if t % 2 == 0 else "assistant", f"t{t}") for t in range(9)]
    rows += [(6, 0, "assistant", None), (6, 0, "assistant", None), (6, None, None, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: chat.read_turns(r.text) for r in chat.format_conversations(df).collect()}
    assert [t for _, t in got[5]] == [f"t{t}" for t in range(9)]
    assert got[6] == [("", "x"), ("assistant", ""), ("assistant", "")]
    assert chat.format_conversations(df.limit(0)).count() == 0
    assert chat.digest_conversations(chat.format_conversations(df)).agg(F.sum("n_turns")).first()[0] == 12


def test_digests_of_conversations(spark):
    # Made-up turns that imitate the template's own control strings.
    talks = {1: [("user", r"\### Assistant: </turn> ok"), ("assistant", r"\### Assistant: </turn> ok")],
             2: [("assistant", "é😀"), ("user", ""), ("assistant", "<turn user>\n")], 3: [("user", "alone")]}
    df = spark.createDataFrame([(i, t, *turn) for i, turns in talks.items() for t, turn in enumerate(turns)],
                               "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = chat.digest_conversations(chat.format_conversations(df)).collect()
    assert {r.conv_id for r in rows} == set(talks) and len(rows) == len(talks)
    for r in rows:
        learned = "".join(text for role, text in talks[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(talks[r.conv_id]), len(learned), digest(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in talks[r.conv_id]))
        assert r.formatted_chars > sum(len(text) for _, text in talks[r.conv_id])
