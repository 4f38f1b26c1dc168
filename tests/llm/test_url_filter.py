import math
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from searchtrail.llm import queries
from searchtrail.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from tests.llm.corpora import create_documents_df, generate_random_text, sample_rows
from tests.support import data_dir, sort_rows, get_query_plan, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string"


def mean_log_likelihood(url: str, model: dict[str, Counter]) -> float:
    padded, log_likelihood = f"\2\2\2\2{url}\3", 0
    for pos in range(4, len(padded)):
        probability = 1 / 256
        for counts in filter(
            None, (model.get(padded[pos - length : pos]) for length in range(5))
        ):
            probability = (counts[padded[pos]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_sample_page_log_likelihood_ratios_match_reference(spark):
    verdicts_df = queries.url_verdicts(spark, data_dir("sf0.01"))
    rows = verdicts_df.collect()
    urls = dict(sample_rows("pages", "page_id", "url"))
    models = {ALLOW: defaultdict(Counter), BLOCK: defaultdict(Counter)}
    for row in rows:
        padded = f"\2\2\2\2{urls[row.page_id]}\3"
        url_hash = xxh64_intdigest(urls[row.page_id], 42)
        for pos in (
            range(4, len(padded))
            if row.rule and (url_hash - 2**64 * (url_hash >> 63)) % 5
            else []
        ):
            for length in range(5):
                models[row.verdict][padded[pos - length : pos]][padded[pos]] += 1
    assert len(rows) == len(urls) and not re.search(
        "Python|Pandas|InArrow", get_query_plan(verdicts_df)
    )
    for row in rows:
        allow_score, block_score = (
            mean_log_likelihood(urls[row.page_id], model) for model in models.values()
        )
        assert row.ratio == pytest.approx(allow_score - block_score)


def test_url_parsing_and_rule_matching_edge_cases(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://www.a.example.com/en/": (
            "www.a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/\n🌙": ("net", "/fr/\n🌙", "net/fr/", BLOCK),
        "a://É.NET/es/b://c": ("É.net", "/es/b://c", "net/es/", BLOCK),
        "x://com/" + "a" * 100_000: ("com", "/" + "a" * 100_000, "com/", ALLOW),
        "http://a.com?/en/": ("a.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, None)),
    }
    rows = [*enumerate(cases), (None, ""), (0, next(iter(cases)))]
    results = judge_urls(
        create_documents_df(spark, rows, PAGE_SCHEMA), queries.URL_RULES
    ).collect()
    assert {row.verdict for row in results} == {ALLOW, BLOCK}
    actual = sort_rows((*row[:4], row.rule and row.verdict) for row in results)
    assert actual == sort_rows((page_id, *cases[url]) for page_id, url in rows)


def test_unmatched_urls_are_classified_like_similar_rule_matched_urls(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["news", "science", "recipes"],
        BLOCK: ["casino", "jackpot", "pills"],
    }
    pages = [
        (
            verdict,
            f"https://{generate_random_text(rng.random(), 1)}.{domain}/{'-'.join(rng.choices(topics[verdict], k=2))}",
        )
        for verdict, domain in [
            (ALLOW, "good"),
            (BLOCK, "bad"),
            (ALLOW, "test"),
            (BLOCK, "test"),
        ]
        * 100
    ]
    rows = [(page_id, url) for page_id, (_, url) in enumerate(pages)]
    verdicts_df = judge_urls(
        create_documents_df(spark, rows, PAGE_SCHEMA),
        [Rule(ALLOW, "good"), Rule(BLOCK, "bad")],
    )
    unmatched_rows = collect_sorted_rows(
        verdicts_df.where("rule is null"), "page_id", "verdict"
    )
    assert (
        len(unmatched_rows) == 200
        and sum(verdict == pages[page_id][0] for page_id, verdict in unmatched_rows)
        >= 196
    )


def test_handles_empty_rules_and_empty_input(spark):
    verdicts_df = judge_urls(
        create_documents_df(spark, [(1, "http://a.test/")], PAGE_SCHEMA), []
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict", "allow_probability") == [
        (None, ALLOW, 0.5)
    ]
    assert (
        judge_urls(
            create_documents_df(spark, [], PAGE_SCHEMA), queries.URL_RULES
        ).collect()
        == []
    )
