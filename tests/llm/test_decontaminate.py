"""Edit distances against dynamic programming, and recall of leaked items."""

from __future__ import annotations

import random

import pytest

from mise.llm.decontaminate import drop_leaks, edit_distance, find_leaks, find_short_items


def _brute_force(item: bytes, passage: bytes) -> int:
    row = [0] * (len(passage) + 1)
    for i, x in enumerate(item, 1):
        now = [i]
        for j, y in enumerate(passage, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return min(row)


def test_edit_distance_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 14)))
        passage = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 25)))
        assert edit_distance(item, passage) == _brute_force(item, passage)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up items, documents that quote them with up to 6 per cent of edits, and clean ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeionrstlkm") for _ in range(rng.randint(2, 9)))
    items = [(k, " ".join(word() for _ in range(rng.randint(12, 60)))) for k in range(60)]
    docs = []
    for k, text in items:
        letters = list(text)
        for _ in range(len(text) * (k % 4) * 2 // 100):
            place = rng.randrange(len(letters))
            letters[place] = rng.choice(["", "x", letters[place] + "q"])
        docs.append((k, f"{' '.join(word() for _ in range(50))}\n{''.join(letters).upper()}  {word()}", "a", 1))
        docs.append((1000 + k, " ".join(word() for _ in range(200)), None, None))
    odd = [(2000, None, None, 1), (2001, "", "a", 1), (2002, "tiny item", "a", 1), (2003, items[0][1] * 40, "a", 1)]
    items += [(500, None), (501, ""), (502, "tiny item"), (503, items[3][1])]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, item_id string, edits int"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_leaks_are_found_and_clean_documents_left_alone(tables):
    docs, items = tables
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    expected = {(k, k) for k in range(60)} | {(3, 503), (2003, 0)}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns
    assert left.where("doc_id >= 1000").count() == 63


def test_empty_tables(tables):
    docs, items = tables
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def _plain(text: str) -> bytes:
    return b" ".join(text.encode().lower().split())


def _edited(rng: random.Random, text: str, edits: int, evenly: bool) -> str:
    """``text`` with so many letters changed, dropped or added."""
    letters = list(text)
    places = [len(text) * (2 * k + 1) // (2 * edits) for k in range(edits)] if evenly else rng.sample(range(len(text)), edits)
    for place in places:
        letters[place] = rng.choice(["", "x", letters[place] + "q"])
    return "".join(letters)


@pytest.mark.parametrize("evenly", [False, True])
def test_every_leak_up_to_the_edit_limit_is_found(spark, evenly):
    """Made-up items of 5 to 60 words with edits of 10 per cent of their length."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeionrstlkm") for _ in range(rng.randint(2, 9)))
    items = [(k, " ".join(word() for _ in range(5 + k % 56))) for k in range(224)]
    docs = [(k, f"{word()} {_edited(rng, text, len(text) // 10, evenly)}\n\n {word()}") for k, text in items]
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(k, k): _brute_force(_plain(text), _plain(docs[k][1])) for k, text in items}


def test_one_changed_letter_in_every_third_word_hides_nothing(spark):
    """Made-up items of long words: few edits, yet no three neighbouring words stay whole."""
    rng = random.Random(8)
    items = [(k, " ".join("".join(rng.choice("aeionrstlkm") for _ in range(8)) for _ in range(30))) for k in range(40)]
    docs = [(k, " ".join("x" + w[1:] if n % 3 == 2 else w for n, w in enumerate(text.split()))) for k, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(k, k, 10) for k in range(40)}


def test_items_without_spaces_are_found(spark):
    """Made-up questions in Chinese, Japanese and Thai, copied whole or with one character changed."""
    items = [(1, "水在標準大氣壓下加熱到攝氏一百度時會發生什麼變化"), (2, "日本で一番高い山は何という名前ですか"),
             (3, "ประเทศไทยมีกี่จังหวัดในปัจจุบัน"), (4, "最長的河是哪條"), (5, "世界上最長的河")]
    docs = [(1, "練習題：" + items[0][1] + "？請作答。"), (2, "問題" + items[1][1].replace("名前", "名称") + "。"),
            (3, "ข้อสอบ" + items[2][1] + "ตอบ"), (4, "最長的河是哪條"), (5, "今天的天氣很好，我們一起去公園散步吧。")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3)}


def test_short_items_are_found_whole_and_drop_nothing(spark):
    """Made-up short questions, some of which are only parts of a document's words."""
    items = [(1, "Who won?"), (2, "pi"), (3, "最長的河是哪條"), (4, None), (5, "?!"), (6, ""), (7, "a b c d"),
             (8, "this item has more than four words")]
    docs = [(1, "So:\n WHO  won, then? Who won?"), (2, "a pie"), (3, "題：最長的河是哪條？"), (4, None), (5, ""), (6, "pi"),
            (7, "z a b c d"), (8, "who has won"), (9, items[7][1]), (None, "a b c")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits) for r in find_short_items(docs, items).collect())
    assert found == [(1, 1, 0), (3, 3, 0), (6, 2, 0), (7, 7, 0)]
    assert drop_leaks(docs, items).count() == 9
    assert find_short_items(docs.limit(0), items).count() == find_short_items(docs, items.limit(0)).count() == 0
