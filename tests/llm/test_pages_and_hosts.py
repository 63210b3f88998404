"""Main-text extraction and URL filtering on small pages made up for the tests."""

import time

from pyspark.sql import functions as F

from chalkline.llm import fixity, hosts, wrappers


def page(body, title="t"):
    return f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body>{body}</body></html>"


def test_page_furniture_and_markup_are_left_out():
    source = page(
        "<nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>one\n two<br><p>th<i>re</i>e"
        "<form>mail</form><div id=comments><p>first!</div></article><footer>&copy;</footer>")
    assert wrappers.main_text(source, None) == "A & B\none two\nthree"


def test_content_with_names_like_those_of_furniture_stays():
    source = page(
        "<article class='post comments-open'><header><h1>Title</h1></header><div class='post-header'><h2>Part</h2></div>"
        "<section id='related-work'>Others</section><h2 id='social-history'>History</h2><div class='menu-prices'>Soup</div>"
        "<div class='ad'>Buy</div><div class='comments'>first!</div></article>")
    assert wrappers.main_text(source, None) == "Title\nPart\nOthers\nHistory\nSoup"
    assert wrappers.main_text(page("<div class='site-footer'>Us</div><section id='related-work'>Others</section>"), None) == "Others"


def test_text_that_is_the_same_on_all_pages_of_a_host_is_template(spark):
    rows = [(i, f"http://a.example/{i}", page(f"<div class=w><p>Story {i}</p></div><section>Read us daily</section>")) for i in range(8)]
    rows += [(20, "http://b.example/", page("<div class=w><p>Alone</p></div><section>Read us daily</section>"))]
    rows += [(21, None, None), (22, "http://a.example/x", "")]
    found = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3"
    assert found[20] == "Alone\nRead us daily"  # one page tells nothing about its template
    assert found[21] == "" and found[22] == ""


def test_ids_made_from_titles_do_not_make_a_tree_grow(spark):
    def trees(n):
        names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(n)]
        rows = [(f"http://a.example/{x}", page(f"<section>Read us daily</section><h2 id='history-of-{x}'>On {x}</h2>")) for x in names]
        return [r.tree for r in wrappers.host_wrappers(spark.createDataFrame(rows, "url string, html string")).collect()]

    few, many = trees(20), trees(200)
    assert len(few) == len(many) == 1 and len(many[0]) < 1.5 * len(few[0])


def test_a_notice_that_differs_on_some_pages_is_still_template(spark):
    notice = {0: "Happy new year", 1: "Moved"}
    rows = [(i, f"http://a.example/{i}", page(f"<div>{notice.get(i, 'Read us daily')}</div><p>Story {i}</p>")) for i in range(20)]
    found = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{notice[i]}\nStory {i}" if i in notice else f"Story {i}" for i in range(20)}


def texts_of(spark, pages):
    rows = [(i, f"http://a.example/{i}", source) for i, source in enumerate(pages)]
    return {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_a_report_that_some_pages_share_is_content(spark):
    found = texts_of(spark, [page(f"<h1>Headline {i}</h1><p>{'The same report' if i < 6 else f'Report {i}'}</p><p>Read us daily</p>") for i in range(16)])
    assert found == {i: f"Headline {i}\n{'The same report' if i < 6 else f'Report {i}'}" for i in range(16)}


def test_a_constant_paragraph_between_varying_ones_is_template(spark):
    found = texts_of(spark, [page(f"<div><p>One {i}</p><p>Subscribe to the letter</p><p>Two {i}</p></div>") for i in range(12)])
    assert found == {i: f"One {i}\nTwo {i}" for i in range(12)}


def test_deep_pages_take_time_in_proportion(spark):
    def deep(i, levels):
        return page("<div>" * levels + f"Story {i}" + "</div>" * levels + "<p>Read us daily</p>" + "</b>" * levels)

    assert texts_of(spark, [deep(i, 1500) for i in range(8)]) == {i: f"Story {i}" for i in range(8)}
    started = time.process_time()
    assert wrappers.main_text(deep(1, 50_000), None) == "Story 1\nRead us daily"
    assert time.process_time() - started < 10


def test_partitions_without_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", page("<p>x</p>"))], "page_id long, url string, html string")
    assert [r.text for r in wrappers.extract(pages.repartition(5)).collect()] == ["x"]
    assert wrappers.extract(pages.where("false")).count() == 0


def test_matching_keeps_the_order_of_siblings():
    def tree(*labels):
        return wrappers.Node("body", [wrappers.Node(x) for x in labels])

    assert wrappers.match(tree("a", "b", "c"), tree("a", "c", "b"))[0] == 3
    merged = tree("a", "c")
    wrappers.merge(merged, tree("a", "b", "c"))
    assert [c.label for c in merged.children] == ["a", "b", "c"]


def test_longest_rule_wins_and_paths_count(spark):
    urls = [
        ("http://x.net/a", "net/"), ("https://EXAMPLE.net/en/1", "example.net/en/"), ("http://m.example.net/en/?q", "example.net/en/"),
        ("http://example.com/de/1", "example.com/de/"), ("http://example.com/den", None), ("http://x.org/fr/", "org/fr/"),
        ("http://notexample.net.org/", None), ("http://x.net", None), ("no address", None), (None, None)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, bad int")
    rows = {r.page_id: r for r in hosts.judge_urls(pages, none).collect()}
    assert [rows[i].rule for i in range(len(urls))] == [r for _, r in urls]
    assert rows[1].host == "example.net" and rows[1].path == "/en/1" and rows[1].verdict == "allow"
    assert rows[8].host == rows[9].path == "" and all(r.verdict for r in rows.values())


def test_reputation_is_shrunk_towards_the_domain(spark):
    rows = [("good.a.com", 0)] * 60 + [("bad.b.com", 1)] * 60 + [("new.b.com", None), ("new.a.com", None), ("one.a.com", 1)]
    found = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["good.a.com"].mean < found["new.a.com"].mean < found["new.b.com"].mean < found["bad.b.com"].mean
    assert found["one.a.com"].mean < 0.9 and found["bad.b.com"].low > 0.5 > found["one.a.com"].low


def test_audit_finds_exactly_the_changed_records(spark):
    left = spark.range(3000).select(
        F.format_string("f%d", F.col("id") % 2).alias("file"), F.col("id").alias("position"), F.repeat(F.col("id").cast("string"), 60).alias("content"))
    # Deliberately corrupted for the test: same length, other content.
    right = left.withColumn("content", F.when(F.col("position").isin(17, 2998), F.reverse("content")).otherwise(F.col("content")))
    found = fixity.audit(left, right).collect()
    assert sorted((r.file, r.state) for r in found) == [("f0", "changed"), ("f1", "changed")]
    assert fixity.audit(left, left).count() == 0
    missing = fixity.audit(left, left.where("position <> 2999")).collect()
    assert [r.state for r in missing] == ["left only"]


def test_audit_aligns_records_after_one_of_another_length(spark):
    texts = [f"record {i} " * 40 for i in range(2000)]
    # Deliberately corrupted for the test: one record longer, one missing, one added, one changed, two swapped.
    copy = dict(enumerate(texts))
    copy[5] += "!"
    copy[900] = copy[900].upper()
    copy[1200], copy[1201] = copy[1201], copy[1200]
    del copy[700]
    copy[1500.5] = "new"

    def replica(records):
        return spark.createDataFrame([("f", float(p), t) for p, t in records.items()], "file string, position double, content string")

    def offset(i):
        return sum(map(len, texts[:i]))

    found = {(r.offset, r.length, r.state, r.right_length) for r in fixity.audit(replica(dict(enumerate(texts))), replica(copy)).collect() if r.state != "right only"}
    assert {f for f in found if f[2] != "moved"} == {
        (offset(5), len(texts[5]), "changed", len(texts[5]) + 1), (offset(700), len(texts[700]), "left only", None),
        (offset(900), len(texts[900]), "changed", len(texts[900]))}
    assert {f[0] for f in found if f[2] == "moved"} == {offset(1200), offset(1201), offset(1202)}
    new = fixity.audit(replica(dict(enumerate(texts))), replica(copy)).where("state = 'right only'").collect()
    assert [(r.length, r.left_digest, r.right_length) for r in new] == [(3, None, 3)]


def test_audit_of_equal_records_and_records_without_bytes(spark):
    left = spark.createDataFrame([(None, i, t) for i, t in enumerate(["a", "x", "x", "x", None, "", "b"])], "file string, position long, content string")
    right = left.withColumn("content", F.when(F.col("position") == 2, "y").otherwise(F.col("content")))
    assert [(r.file, r.offset, r.state) for r in fixity.audit(left, right).collect()] == [("", 2, "changed")]
    assert fixity.audit(left.where("false"), left.where("false")).count() == 0
