"""Jobs that compare or deal documents, against plain Python over small tables."""

import re
from collections import Counter, defaultdict

from fareline.llm.benchmark import find_benchmark_passages
from fareline.llm.components import connected_components
from fareline.llm.lines import drop_shared_lines
from fareline.llm.shards import assign_slots, load_slot_map, save_slot_map, shard_documents
from fareline.llm.urls import judge_urls
from fareline.session import checkpoint_root, new_work_dir

from .rows import documents, table

ROWS = documents()


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def test_shared_lines_stay_in_the_last_document(spark):
    checkpoint_root(spark)
    rows = [*ROWS, *((i, "a line that very many documents share\nown line %d of this document" % i) for i in range(2000, 2300)),
            (None, "a line that very many documents share"), (5000, "　a line that very many documents share")]
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    wanted = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        wanted.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_shared_lines(table(spark, rows, n_lines="clash", keep="clash"))
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == Counter(wanted)
    assert drop_shared_lines(table(spark, ROWS).limit(0)).count() == 0


def test_shards_are_near_equal_and_gapless(spark):
    checkpoint_root(spark)
    rows = [*ROWS, *((i, "text " * (i % 90)) for i in range(1000, 3000)), (None, "x"), (None, None)]
    found = shard_documents(table(spark, rows, size="clash"), new_work_dir(spark, "slots"), slots=512).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").encode()) + 1) for i, t in rows)
    fill, places = Counter(), defaultdict(list)
    for r in found:
        fill[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert len(fill) == 16 and max(fill.values()) - min(fill.values()) < 0.05 * max(fill.values())
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert shard_documents(table(spark, rows).limit(0), new_work_dir(spark, "slots")).count() == 0


def test_rebalancing_moves_few_slots_and_keeps_versions(spark):
    loads = {slot: 100 + slot % 7 for slot in range(800)}
    first = assign_slots(loads, 16)
    loads[0] += 500
    second = assign_slots(loads, 17, current=first, tolerance=0.01)
    moved = [slot for slot in loads if first[slot] != second[slot]]
    assert len(moved) < 800 / 17 * 1.3 and sum(second[s] == 16 for s in moved) > 0.9 * len(moved)
    path = new_work_dir(spark, "slots")
    save_slot_map(spark, path, 1, first)
    save_slot_map(spark, path, 2, second)
    assert {r.virtual_slot: r.shard for r in load_slot_map(spark, path, 1).collect()} == first


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 400)] + [(7, 7), (900, 900), (500, 502), (502, 501), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    wanted = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)} | {900: 900, 500: 500, 501: 500, 502: 500}
    assert found == wanted
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_url_rules_and_aliases(spark):
    checkpoint_root(spark)
    link = '<head><link href="%s" rel="canonical"></head>'
    pages = [
        (1, "http://A.example.org/es/1", "", "block", "example.org/es/"), (2, "https://example.org/x", "", "allow", "org/"),
        (3, "http://x.com/de/9?q=1#a", "", "block", "com/de/"), (4, "http://x.com/fr/", "", "allow", "com/fr/"),
        (5, "http://other.net/copy", link % "http://x.com/de/9?q=1", "block", None),  # its canonical page is blocked
        (6, "http://third.net/a", '<meta http-equiv="refresh" content="0; url=http://other.net/copy">', "block", None),
        (7, "http://fourth.net/a", link % "http://x.com/fr/", "allow", None), (8, "http://fourth.net/a/?utm_source=x#top", link % "http://x.com/de/9?q=1", "allow", None),
        (9, None, "", "allow", None), (10, "no scheme", link % "http://x.com/de/9?q=1", "allow", None), (11, "http://notexample.org", None, "allow", None),
        (12, "http://example.org/en/1?x", "", "block", "example.org/en/1"), (12, "http://other.net/copy", None, "block", None)]
    found = judge_urls(spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").repartition(4)).collect()
    assert Counter((r.page_id, r.rule) for r in found) == Counter((p[0], p[4]) for p in pages)
    assert {r.page_id: (r.host, r.path) for r in found if r.page_id in (1, 3, 9, 10, 11)} == {
        1: ("a.example.org", "/es/1"), 3: ("x.com", "/de/9"), 9: ("", ""), 10: ("", ""), 11: ("notexample.org", "")}
    # 7 and 8 are aliases of each other and, by their links, of an allowed and a blocked page: the explicit allow wins
    assert Counter((r.page_id, r.verdict) for r in found) == Counter((p[0], "allow" if p[0] in (5, 6) or p[1] == "http://other.net/copy" else p[3]) for p in pages)


def test_benchmark_passages_also_with_exchanged_values(spark):
    question = "A train leaves the station at 9 with 120 people and stops after 35 km, where Anna and 12 others leave it. How many of the 120 stay?"
    other = question.replace("120", "77").replace("35 km", "8 miles").replace("Anna", "Boris").replace("12 ", "5 ").replace("at 9", "at 4")
    torn = question.replace("with 120", "with 77")  # one value becomes two; up to the second, the words still match
    rows = [*ROWS, (900, "Some text first. " + question + " And more."), (901, "again " + other), (902, torn), (903, question[: len(question) // 4]),
            (None, question), (900, "Some text first. " + question + " And more.")]
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "too short"), (5, "ten plain words of which a document must hold all")], "item_id long, text string")
    found = find_benchmark_passages(table(spark, rows + [(904, "ten plain words of which a document must hold all")], item_id=3), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 1), (902, 1), (None, 1), (904, 5)} and len(found) == 5
    assert {r.doc_id: r.n_exchanged > 0 for r in found} == {900: False, 901: True, 902: True, None: False, 904: False}
    assert find_benchmark_passages(table(spark, rows), items.limit(0)).count() == 0


def passages(spark, texts, items):
    """The pairs of places in `texts` and `items` of which the text holds a passage of the item."""
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_benchmark_passages(table(spark, list(enumerate(texts))), items).collect()}


def test_benchmark_passages_in_another_case(spark):
    item = "In the old town of Ávila, Maria and Örjan counted 35 storks near the river before the first snow fell"
    texts = [item.upper(), item.lower(), "so " + item.upper().replace("35", "48"), item.swapcase(), "IN THE OLD TOWN NOBODY COUNTED STORKS"]
    assert passages(spark, texts, [item]) == {(0, 0), (1, 0), (2, 0), (3, 0)}


def test_benchmark_passages_of_numbers_and_names(spark):
    items = ["12 + 7 + 31 + 5 + 88 + 46 + 9 + 70 + 23 + 64 + 15 + 2 + 39 + 51 + 8 + 17 + 90 + 33",
             "Guests: Anna, Boris, Clara, David, Emma, Felix, Greta, Hugo, Ida, Jonas, Karla, Leo, Mia, Nils"]
    others = ["13 + 8 + 32 + 6 + 89 + 47 + 10 + 71 + 24 + 65 + 16 + 3 + 40 + 52 + 9 + 18 + 91 + 34",
              "Guests: Olga, Paul, Rosa, Simon, Tilda, Udo, Vera, Willi, Xenia, Yann, Zoe, Arne, Berta, Carl"]
    assert passages(spark, ["Add " + items[0] + " now.", items[1], *others], items) == {(0, 0), (1, 1)}


def test_short_benchmark_items_match_as_a_whole(spark):
    items = ["What is the capital of France?", "The river runs past the old mill and then down to sea",
             "The train took 35 people from here to the town", "Hours after 9 the last boat left our harbour"]
    texts = ["Quiz: what is the capital of France? Paris.", "before it The river runs past the old mill and then down to sea",
             "before it The train took 48 people from here to the town", "about 20 hours after 10 the last boat left our harbour",
             "Surely Paris is the capital of France.", "The river runs past the old mill and then down", "before it This train took 48 people from here to the town"]
    assert passages(spark, texts, items) == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_benchmark_passages_around_an_inconsistent_value(spark):
    items = ["In 2019 the old mill by the river was sold to a baker from the next town, who since 2019 has ground all of his own flour there",
             "He has 5 apples, she has 5 pears, they want 5 plums, we sell 5 figs and you eat 5 nuts"]
    torn = items[0].replace("since 2019", "since 2018")
    other = "He has 6 apples, she has 7 pears, they want 8 plums, we sell 9 figs and you eat 4 nuts"  # no value stays one value
    assert passages(spark, [torn, torn.replace("2019", "1977"), other, items[1].replace("5", "6")], items) == {(0, 0), (1, 0), (3, 1)}


def verdicts(spark, pages):
    """The verdict of each (url, html) in order."""
    checkpoint_root(spark)
    found = judge_urls(spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")).collect()
    return [r.verdict for r in sorted(found, key=lambda r: r.page_id)]


def test_url_rules_reach_pages_by_links_to_other_addresses(spark):
    link, redirect = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    pages = [("http://a.net/1", link % "http://x.com/de/9"), ("http://b.net/1", redirect % "//x.com/de/8"), ("http://c.net/1", link % "http://x.com/en/"),
             ("http://c.net/2", link % "mailto:someone"), ("http://c.net/3", link % "http://[x.com/de/"), ("http://x.com/a/b", link % "../de/7"),
             ("http://x.com/a/c", link % "de/7"), ("http://d.net/1", link % "http://x.com/fr/5"), ("http://d.net/1", redirect % "http://x.com/de/5")]
    assert verdicts(spark, pages) == ["block", "block", "allow", "allow", "allow", "block", "allow", "allow", "allow"]


def test_links_in_any_case_and_quotes_are_read(spark):
    pages = [("http://a.net/1", '<META HTTP-EQUIV="Refresh" CONTENT="0; URL=http://x.com/de/1">'), ("http://b.net/1", '<LINK REL="CANONICAL" HREF="http://x.com/de/2">'),
             ("http://c.net/1", """<meta http-equiv="refresh" content="0; url='http://x.com/de/3'">"""), ("http://d.net/1", "<p>Refresh: http://x.com/de/4</p>")]
    assert verdicts(spark, pages) == ["block", "block", "block", "allow"]
