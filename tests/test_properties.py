"""Column expressions against plain-Python statements of the same rules, on generated inputs."""

import random
import re

from pyspark.sql import functions as F

from trawl.functions.salary import parse_salary
from trawl.functions.urls import canonical_url
from trawl.functions.values import zip_attributes

NB, NNB = "\u00a0", "\u202f"  # no-break space, narrow no-break space


def listing_salary(text):
    """The listing rules written directly: first matching rule wins."""
    if text is None:
        return (None, None, None, "missing")
    t = text.replace(NB, "").replace(NNB, "")
    if t == "По договорённости":
        return (None, None, None, "negotiable")
    nums = [int(n) if len(n) < 19 else None for n in re.findall(r"\d+", t)]
    letters = re.findall(r"[А-Яа-яЁёA-Za-z.]+", t)
    cur = letters[-1] if letters else None
    n1 = nums[0] if nums else None
    n2 = nums[1] if len(nums) > 1 else None
    if "–" in t or "—" in t:
        return (n1, n2, cur, "range") if n1 is not None and n2 is not None else (None, None, None, "unparsed")
    if "от" in t:
        return (n1, None, cur, "from") if n1 is not None else (None, None, None, "unparsed")
    if "до" in t:
        return (None, n1, cur, "to") if n1 is not None else (None, None, None, "unparsed")
    return (n1, n1, cur, "exact") if n1 is not None else (None, None, None, "unparsed")


def _salary_text(rng):
    def num():
        return rng.choice(["", "0", "5", "80", "120"]) + rng.choice(["", NB, NNB, " "]) + rng.choice(["000", "500", ""])

    parts = [rng.choice(["", "от ", "до ", "По договорённости", "Оплата "]), num(),
             rng.choice(["", " – ", " — ", " до ", "-"]), num(), rng.choice(["", " руб.", " USD", " руб./месяц", " KZT."])]
    return "".join(parts) if rng.random() > 0.05 else None


def test_listing_salary_matches_rules(spark):
    rng = random.Random(11)
    texts = [_salary_text(rng) for _ in range(400)] + ["По договорённости", "до", "—", "от 1 до 2", NB]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: tuple(r.s) for r in df.select("i", parse_salary(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == listing_salary(t), t


def pair_attributes(names, values):
    """Positional pairing written directly: strip, pad with null, last repeat wins, plain numbers typed."""
    number = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    out = {}
    for i, n in enumerate(names):
        if n is None:
            continue
        key = n.strip()
        v = values[i].strip() if i < len(values) and values[i] is not None else None
        out.pop(key, None)
        out[key] = None if v is None else (v, float(v) if number.fullmatch(v) else None)
    return out


def test_zip_attributes_matches_pairing(spark):
    rng = random.Random(5)
    words = ["Вес", " Цвет", "Цвет ", "a", "b\n", "Длина"]
    vals = ["1", "1.5", "1,5", " 2e3 ", "nan", "1d", "-3", "x", " 7 "]
    rows = []
    for i in range(200):
        names = [rng.choice(words) for _ in range(rng.randint(0, 5))]
        values = [rng.choice(vals) for _ in range(rng.randint(0, 6))]
        rows.append((i, names, values))
    df = spark.createDataFrame(rows, "i int, n array<string>, v array<string>")
    got = {r.i: r.m for r in df.select("i", zip_attributes(F.col("n"), F.col("v")).alias("m")).collect()}
    for i, names, values in rows:
        want = pair_attributes(names, values)
        have = {k: (None if v is None else (v.text, v.num)) for k, v in got[i].items()}
        assert have == want, (names, values)


def drop_tracking(url, params=("from", "query")):
    """Query parameters removed by name, written directly."""
    m = re.match(r"^([^?#]*)(\?[^#]*)?(#.*)?$", url)
    base, query, frag = m.group(1), (m.group(2) or "")[1:], m.group(3) or ""
    kept = [p for p in query.split("&") if p and p.split("=", 1)[0] not in params]
    return base + ("?" + "&".join(kept) if kept else "") + frag


def test_canonical_url_matches_direct_removal(spark):
    rng = random.Random(2)
    params = ["from=search", "query=a+b", "id=7", "fromx=1", "query", "q=from", "", "page=2"]
    urls = []
    for _ in range(300):
        q = "&".join(rng.choice(params) for _ in range(rng.randint(0, 4)))
        urls.append("https://jobs.example/vacancy/1" + (("?" + q) if rng.random() > 0.2 else "") + rng.choice(["", "#top"]))
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string")
    got = {r.i: r.c for r in df.select("i", canonical_url(F.col("u")).alias("c")).collect()}
    for i, u in enumerate(urls):
        assert got[i] == drop_tracking(u), u
