"""Quality counts against a plain per-text version, and the verdict on made-up junk."""

from __future__ import annotations

import re
from collections import Counter

from pesaflow.llm import quality
from tests.llm.samples import ODD, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_plain_python(spark):
    texts = ODD + [prose(i, 20 * i, 3 + i) for i in range(30)] + ["a b c\na b c\n# | $ x\nx", "é|é " * 60]
    got = quality.clean_lines(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row[1:7]) == counts(texts[row.doc_id]), row.doc_id


def test_clean_text_stays_and_junk_goes(spark):
    good = "\n".join(prose(i, 40) for i in range(4))
    menu = "\n".join("Home | News | Sport | Weather | About" for _ in range(30))
    shout = " ".join(f"BUY{i} NOW{i}!!" for i in range(80))
    symbols = " ".join(f"word{i}### more{i}$$$" for i in range(60))
    stutter = " ".join(f"w{i} " * 9 for i in range(20))
    rows = {r.doc_id: r for r in quality.clean_lines(frame(spark, [good, menu, shout, symbols, stutter, good + "\n" + symbols])).collect()}
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert rows[0].clean_text == good and rows[0].lost_chars == 0


def test_failing_lines_leave_the_text(spark):
    good = prose(1, 60) + "\n" + prose(2, 60)
    docs = frame(spark, [good + "\nHome | News | Sport\n" + prose(3, 60), "too short"])
    kept = quality.keep_good(docs).collect()
    assert [r.text for r in kept] == [good + "\n" + prose(3, 60)]
    assert kept[0].n_chars == len(kept[0].text) and list(kept[0].asDict()) == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_sentences_end_in_any_script(spark):
    """Short lines count as headings unless whole characters close them."""
    closed = ["你好。", "Так.", "何？", "« Oui »", "“Yes”", "हाँ।", "نعم؟", "So…", "x)"]
    headings = ["Сигнал", "Konie się", "你好", "é", "Ûb", "»x", "\u0126"]
    body = "\n".join(prose(i, 40) for i in range(2))
    rows = {r.doc_id: r for r in quality.clean_lines(frame(spark, [f"{body}\n{line}" for line in closed + headings])).collect()}
    assert [rows[i].lost_chars for i in range(len(rows))] == [0] * len(closed) + [len(line) for line in headings]
