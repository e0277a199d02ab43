"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_labelled_texts,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Normal, junk, edge-case, duplicate and very long texts with unique ids, plus labels, benchmark and pages."""
    texts, quality = make_labelled_texts(120)
    items = [
        (9, prose(900, 30)),
        (10, prose(900, 12)),
        (11, "One"),
        (12, None),
        (13, "?!"),
    ]
    long_text = (
        f"{prose(1_000, 60_000)} {items[0][1]} last@example.com under the MIT license"
    )
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(long_text, 40, 0),
        texts[1],
        mutate_text(texts[119], 1, 0),
        texts[2].upper(),
    ]
    texts |= {-1 - i: text for i, text in enumerate(extra_texts)}
    hosts = (
        "example.org",
        "A.Example.ORG",
        "notexample.org",
        "org",
        "x.com",
        "x.com:80",
        "É.net",
        "xcom",
        "",
    )
    paths = (
        "",
        "/",
        "/es/1",
        "/ES/1",
        "/en/12?x",
        "/en/2#/es/",
        "/fr/3.html",
        "/de/",
        "/de",
        "?to=http://y.com/de/",
    )
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "a\n://x.com/de/\n",
        *(f"https://{h}{p}" for h in hosts for p in paths),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=texts.items(),
        labels=[
            *((doc_id, label, 0) for doc_id, label in quality.items()),
            (-1, None, None),
            (999, 1, 1),
        ],
        benchmark=items,
        pages=enumerate(urls),
    )


@pytest.fixture(scope="session")
def repeated_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Six documents and six pages, with duplicate rows, duplicate ids and nulls in every column of every table."""
    text = f"{prose(1, 80)} someone@example.com"
    return write_corpus(
        tmp_path_factory.mktemp("repeated_corpus"),
        documents=[
            (1, text),
            (1, text),
            (1, prose(2, 70)),
            (None, prose(3, 60)),
            (None, None),
            (2, text),
        ],
        labels=[
            (1, 1, 0),
            (1, 1, 0),
            (2, 0, None),
            (2, 1, 1),
            (None, 0, 0),
            (3, None, None),
        ],
        benchmark=[(None, prose(2, 12)), (1, None), (2, "absent"), (2, "absent")],
        pages=[
            (1, "http://a.net/1"),
            (1, "http://a.net/1"),
            (1, "http://a.net/2"),
            (None, "x"),
            (None, None),
            (2, ""),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
