"""Exact copies, near copies and repeated lines against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import pytest
import xxhash

from personflow.llm import components, exact_dedup, line_dedup, simhash
from personflow.llm.components import connected_components
from personflow.llm.support import read
from tests.llm.conftest import odd_rows


def _squeezed(text: str | None) -> str:
    return "".join((text or "").encode("utf-8").decode("utf-8").translate(dict.fromkeys(b" \t\n\x0b\x0c\r")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_groups_match_sql(spark, data_root, folder, either_join):
    connection = duckdb.connect()
    path = f"{data_root}/{folder}/documents.parquet"
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    expected = Counter(connection.execute(exact_dedup.EXACT_GROUPS_SQL).fetchall())
    groups = exact_dedup.exact_groups(read(spark, f"{data_root}/{folder}", "documents"))
    assert Counter(map(tuple, groups.collect())) == expected


def test_exact_groups_of_odd_rows(odd_docs, no_docs, either_join):
    groups = exact_dedup.exact_groups(odd_docs).collect()
    assert len(groups) == len(odd_rows())
    sizes = {(row.doc_id, row.group_size) for row in groups}
    assert {(1, 5), (2, 4), (3, 4), (4, 4), (5, 1), (6, 5), (7, 1)} <= sizes
    # The longest of the equal texts stays: the one with two spaces and no id.
    assert {row.keep_id for row in groups if row.doc_id in (1, 6)} == {None}
    assert {row.keep_id for row in groups if row.doc_id in (2, 3)} == {4}
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_exact_duplicates_leave_one_row_per_text(odd_docs, no_docs, either_join):
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [_squeezed(row.text) for row in left.collect()]
    assert sorted(texts) == sorted({_squeezed(row[1]) for row in odd_rows()})
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def _slow_fingerprint(text: str, size: int = 3) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_takes_the_majority_of_every_bit():
    for text in ("", " ", "One", "one two", "A b C d", "É a b É a b", "x y z " * 50, "a b c\x0bd e"):
        assert simhash.text_fingerprint(text) == _slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_close_pairs_are_all_pairs_within_the_distance(spark, max_bits):
    draw = random.Random(7)
    values = {0, (1 << 64) - 1, 1 << 63, 1 << 63 | 1}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(12):
            values.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits).collect()
    found = {frozenset((row.a, row.b)) for row in pairs}
    expected = {
        frozenset((a, b)) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits
    }
    assert found == expected


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 30)]
    links = [*chain, *star, (-5, 7), (1, 1), (40, 41), (41, 40), (42, 40)]
    random.Random(1).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    expected = {i: 100 for i in range(101, 161)} | {i: -5 for i in range(7, 30)} | {41: 40, 42: 40}
    assert {node: root for node, root in found.items() if node != root} == expected


def test_near_duplicate_groups_match_union_find(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.001", "documents")
    rows = docs.select("doc_id", "text").collect()
    prints = {row.doc_id: _slow_fingerprint(row.text) for row in rows}
    root = {i: i for i in prints}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= 3:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    found = simhash.near_duplicate_groups(docs).collect()
    assert {tuple(r) for r in found} == {(i, f"{prints[i]:016x}", top(i)) for i in prints}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs, either_join):
    groups = {(row.doc_id, row.component_id) for row in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (6, 1), (2, 2), (3, 2), (4, 2), (5, 5), (7, 7), (None, 1), (None, 2)} == groups
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    ids = [row.doc_id for row in left.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 2, 5, 7] and ids.count(None) == 2
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def _without_repeats(rows: list[tuple[int, str]]) -> dict[int, str]:
    seen, left = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        places = [i for i, line in enumerate(lines) if line.split()]
        removed = set()
        for at in range(len(places) - 2):
            window = tuple(" ".join(lines[i].split()) for i in places[at : at + 3])
            if window in seen:
                removed |= set(range(places[at], places[at + 2] + 1))
            seen.add(window)
        left[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in removed)
    return left


def test_repeated_windows_are_removed_after_their_first_place(spark, either_join):
    draw = random.Random(3)
    rows = [(i, "\n".join(draw.choice(["a b", "a  b", "c", "d", "", " ", "e"]) for _ in range(12))) for i in range(60)]
    result = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text for row in result} == _without_repeats(rows)
    lines = defaultdict(int, {i: len(text.split("\n")) for i, text in rows})
    assert all(row.n_lines == lines[row.doc_id] for row in result)
    removed_all = [row for row in result if row.n_removed == row.n_lines]
    assert all(row.text == "" for row in removed_all)


def test_long_passages_of_one_or_two_lines_are_removed(spark):
    def words(name: str, n: int) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    one, half, rest, short = words("a", 51), words("b", 25), words("c", 26), words("d", 50)
    texts = [
        f"x\n{one}\ny\n{half}\n \n{rest}\nz\n{short}",
        f"k\n {one.replace(' ', '  ')}\nl",
        f"{half}\n{rest}",
        f"m\n{half}\nn\n{rest}",
        short,
        one,
        f"o\n{one}\np\n{short}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: "k\nl", 2: "", 3: texts[3], 4: short, 5: "", 6: f"o\np\n{short}"}


def test_repeated_lines_of_odd_rows(odd_docs, no_docs, either_join):
    result = line_dedup.drop_repeated_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, "n_lines", "n_removed"]
    assert Counter(row.text for row in result.collect()) == Counter(row[1] for row in odd_rows())
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_linked_texts_are_never_gathered_on_the_driver(spark, data_root, monkeypatch):
    plans = []

    def noted(df, label, saved=components.saved):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, label)

    monkeypatch.setattr(components, "saved", noted)
    monkeypatch.setattr(simhash, "saved", noted)
    groups = simhash.near_duplicate_groups(read(spark, f"{data_root}/sf0.001", "documents"))
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
