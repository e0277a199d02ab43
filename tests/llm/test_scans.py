"""Tests for the PII, secret and license scanners. All identifiers and credentials are synthetic."""

import re
from random import Random

import pytest

from termwise.llm import corpus, jobs
from termwise.llm.license_templates import TEMPLATES, LicenseTemplate
from termwise.llm.licenses import MAX_TEMPLATE_CHARS, find_licenses
from termwise.llm.personal_data import (
    BootstrapOptions,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from termwise.llm.secret_scan import ENCODINGS, randomness_tests_sql, find_secrets
from termwise.sources.scratch import materialize
from tests.builders import rows
from tests.llm.corpora import collect_by_id, make_documents, prose

MIT_NOTICE = next(
    template.text for template in TEMPLATES if template.name == "mit notice"
)


def detected_values(result_df, texts, kind):
    spans = collect_by_id(result_df, "spans")
    return {
        texts[doc_id][s.start : s.end]
        for doc_id, (doc_spans,) in spans.items()
        for s in doc_spans
        if s.kind == kind
    }


@pytest.mark.parametrize(("iterations", "reached"), [(1, {"AB"}), (2, {"AB", "ZZ"})])
def test_bootstrapping_expands_one_pattern_hop_per_iteration(
    spark, as_if_large, iterations, reached
):
    sentences = [
        *(f"please contact user{n}@example.com" for n in range(200)),
        *(f"please contact AB-{n:05}" for n in range(20)),
        *(f"badge number AB-{n:05}" for n in range(20)),
        "badge number ZZ-99999",
        *(f"release QQ-{n:05}" for n in range(30)),
        *["release same@example.com"] * 300,
    ]
    texts = dict(enumerate(sentences))
    result_df = find_personal_data(
        make_documents(spark, texts), BootstrapOptions(iterations=iterations)
    )
    assert {
        value[:2] for value in detected_values(result_df, texts, "identifier")
    } == reached


def test_pattern_requires_minimum_distinct_seeds(spark):
    sentences = [
        *(f"Mail: u{n}@example.com, please" for n in range(6)),
        *(f"ping 10.0.0.{n}" for n in range(4)),
    ]
    assert rows(learn_patterns(make_documents(spark, enumerate(sentences)))) == [
        ("mail _", 0.75),
        ("mail _ please", 0.75),
    ]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = {
        1: "\ufeff😀 a@b.cc\ufeff, 10.0.0.1@host.org!",
        2: "+000000000000",
        3: "clean",
        4: None,
        None: "1.1.1.1 ",
    }
    assert collect_by_id(
        redact_personal_data(make_documents(spark, texts)), "text"
    ) == {
        1: ("\ufeff😀 [EMAIL]\ufeff, [EMAIL]!",),
        2: ("[PHONE]",),
        3: ("clean",),
        4: (None,),
        None: ("[IP] ",),
    }


def test_pii_scan_handles_long_runs_and_many_matches(spark):
    texts = {
        1: "é a@b.cc " * 20_000,
        2: "1 " * 100_000 + "a" * 200_000 + " x@y" + ".z" * 50_000,
    }
    actual = collect_by_id(
        find_personal_data(make_documents(spark, texts)),
        "size(spans)",
        "array_max(spans.end)",
    )
    assert actual == {1: (20_000, len(texts[1]) - 1), 2: (1, len(texts[2]))}


def random_tokens(length, count):
    rng = Random(length)
    alphabets = ["".join(char_classes) for char_classes in ENCODINGS.values()]
    return [
        "".join(rng.choices(alphabets[n % len(alphabets)], k=length))
        for n in range(count)
    ]


def test_randomness_statistics_are_calibrated_on_random_tokens(spark):
    stats_df = make_documents(spark, enumerate(random_tokens(200, 400))).selectExpr(
        f"{randomness_tests_sql('text')} AS b"
    )
    mean_square_exprs = (
        f"avg(pow(b.{name}, 2))" for name in ("symbols", "runs", "serial")
    )
    assert rows(stats_df, "avg(b.classes) / 2", *mean_square_exprs)[0] == pytest.approx(
        (1, 1, 1, 1), abs=0.2
    )
    assert {name for (name,) in rows(stats_df, "b.encoding")} == set(ENCODINGS)


def test_secret_scan_detects_random_tokens_and_ignores_non_random_tokens(spark):
    secret_tokens = random_tokens(40, 200)
    non_random_tokens = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagName",
        "maximum_connection_retries_2024",
        "/usr/local/share/applications",
        "0123456789abcdef0123456789abcdef",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1a1a1a1a1a1a1a1a1a1a1a1",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433",
        "mixed/alphabets-fit_no+encoding",
    ]
    texts = dict(
        enumerate(f"é {token}." for token in secret_tokens + non_random_tokens)
    )
    detected = detected_values(
        find_secrets(make_documents(spark, texts)), texts, "random"
    )
    assert detected.isdisjoint(non_random_tokens)
    assert len(detected) >= 0.95 * len(secret_tokens)


def test_non_random_tokens_tighten_threshold_only_for_their_length_bucket(spark):
    short_tokens = random_tokens(20, 40)
    long_tokens = random_tokens(40, 40)

    def detect_with_noise(noise_count):
        texts = dict(
            enumerate(
                [
                    *short_tokens,
                    *long_tokens,
                    *(f"some_setting_number_{n}" for n in range(noise_count)),
                ]
            )
        )
        return detected_values(
            find_secrets(make_documents(spark, texts)), texts, "random"
        )

    baseline = detect_with_noise(0)
    with_noise = detect_with_noise(600)
    assert with_noise < baseline
    assert baseline - with_noise <= set(short_tokens)


def test_edited_license_notice_matches_across_adjacent_diagonals(spark):
    edited_notice = MIT_NOTICE.replace(
        "any person", "any natural or legal person"
    ).replace("merge, ", "")
    split_notice = MIT_NOTICE.replace("to deal", f"{prose(1, 40)} to deal")
    docs_df = make_documents(
        spark,
        {
            1: f"{prose(2, 10)} {edited_notice}",
            2: split_notice,
            3: f"{MIT_NOTICE} {MIT_NOTICE}",
        },
    )
    assert collect_by_id(
        find_licenses(docs_df), "matches.label", "matches.start", "matches.is_verbatim"
    ) == {
        1: (["mit"], [10], [False]),
        2: ([], [], []),
        3: (["mit", "mit"], [0, 49], [True, True]),
    }
    assert collect_by_id(find_licenses(docs_df, max_shift=0), "matches")[1] == ([],)


def test_custom_templates_allow_overlapping_matches_and_enforce_broadcast_limit(spark):
    docs_df = make_documents(spark, {1: "it's it's it's it's"})
    result_df = find_licenses(
        docs_df,
        [
            LicenseTemplate("o'wn", "own", "It's it's"),
            LicenseTemplate("short", "short", "it"),
        ],
        gram_words=2,
    )
    assert collect_by_id(result_df, "matches.start") == {1: ([0, 2, 4],)}
    with pytest.raises(ValueError, match="characters"):
        find_licenses(
            docs_df, [LicenseTemplate("huge", "huge", "x" * (MAX_TEMPLATE_CHARS + 1))]
        )


@pytest.mark.parametrize(
    "job", [jobs.personal_data, jobs.secrets, jobs.licenses, jobs.url_verdicts]
)
def test_query_plans_have_no_python_execution_or_cross_joins(
    spark, sample_dir, monkeypatch, capsys, job
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
