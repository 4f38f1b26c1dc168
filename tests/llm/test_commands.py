"""End-to-end CLI tests that read and write files. All texts and addresses are synthetic."""

import json

import pytest

from searchtrail.cli import main
from searchtrail.llm import commands
from searchtrail.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from searchtrail.llm.token_ids import ID_BYTES, tokenizer_file
from searchtrail.session import create_local_dataframe
from tests.llm.corpora import generate_random_text
from tests.support import collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def run(spark, folder):
    """Provide a helper that runs a CLI command with the given options and returns its output directory."""

    def run_command(name: str, **options: object) -> str:
        flags = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        main([name, f"--output={folder}/{name}", *flags], commands)
        return f"{folder}/{name}"

    return run_command


@pytest.fixture
def stored(spark, folder):
    def write_input(rows: list[tuple], schema: str) -> str:
        create_local_dataframe(spark, rows, schema).write.parquet(f"{folder}/input")
        return f"{folder}/input"

    return write_input


def test_cleaning_commands_can_be_chained(spark, run, stored):
    first_text = generate_random_text(1, 300)
    second_text = generate_random_text(2, 300) + " or" * 30
    passage = generate_random_text(3, 25)
    texts = [
        f"{first_text}<{passage}",
        f"{first_text}<{passage}",
        f"{passage}>{second_text} a@example.test",
        None,
    ]
    rows = [
        *((doc_id, text, "xx") for doc_id, text in enumerate(texts)),
        (4, generate_random_text(4, 300, "бгджзиклмн"), "yy"),
    ]
    filtered_path = run(
        "keep-languages",
        documents=stored(rows, f"{TEXT_SCHEMA}, lang string"),
        languages="xx",
    )
    deduplicated_path = run(
        "remove-repeats",
        documents=run("drop-near-duplicates", documents=filtered_path),
        window=100,
    )
    masked_path = run("mask-personal-data", documents=deduplicated_path)
    assert collect_sorted_rows(spark.read.parquet(masked_path)) == [
        (0, f"{first_text}<", "xx"),
        (2, f">{second_text} [EMAIL]", "xx"),
    ]

    packed_path = run(
        "pack",
        documents=masked_path,
        tokenizer=tokenizer_file(WORD_TOKENIZER),
        end_id=2,
        capacity=64,
    )
    _, *full_lengths = sorted(
        len(ids) // ID_BYTES
        for (ids,) in collect_sorted_rows(spark.read.parquet(packed_path), "ids")
    )
    assert set(full_lengths) == {64}


def test_rejects_language_missing_from_training_data(run, stored):
    with pytest.raises(ValueError, match="no labelled document is in zz"):
        run(
            "keep-languages",
            documents=stored([(1, "word", "xx")], f"{TEXT_SCHEMA}, lang string"),
            languages="xx,zz",
        )


def test_decode_restores_text_and_is_idempotent(spark, run, stored):
    rows = [(1, "École 🌙\n"), (2, "")]
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    encoded_path = run(
        "encode", documents=stored(rows, TEXT_SCHEMA), tokenizer=tokenizer_path
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                spark.read.parquet(
                    run("decode", documents=encoded_path, tokenizer=tokenizer_path)
                )
            )
            == rows
        )


def test_score_and_fingerprint_commands(spark, run, stored):
    documents_path = stored([(1, "a b"), (2, "b a"), (3, "c")], TEXT_SCHEMA)
    scores_df = spark.read.parquet(
        run("score", documents=documents_path, held_out="doc_id = 3")
    )
    assert collect_sorted_rows(scores_df, "doc_id", "held_out", "n_known") == [
        (1, False, 3),
        (2, False, 3),
        (3, True, 1),
    ]
    signatures = dict(
        collect_sorted_rows(
            spark.read.parquet(run("fingerprint", documents=documents_path, samples=4))
        )
    )
    assert signatures[1] == signatures[2] != signatures[3]


def test_nearest_vectors(spark, run, stored):
    vectors_path = stored(
        [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])],
        "vec_id long, embedding array<float>",
    )
    output_path = run(
        "nearest", queries=vectors_path, vectors=vectors_path, k=1, scale=1
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, 1, 2, 2),
        (2, 1, 3, 3),
        (3, 1, 2, 3),
    ]


def test_loads_url_rules_from_file(spark, run, stored, tmp_path):
    pages_path = stored(
        [(1, "https://a.test/x"), (2, "https://a.test/ads/x")],
        "page_id long, url string",
    )
    rules = [
        {"verdict": "allow", "host": "test"},
        {"verdict": "block", "host": "a.test", "path": "/ads/"},
    ]
    rules_file = tmp_path / "rules.json"
    rules_file.write_text(json.dumps(rules, indent=2))
    verdicts_df = spark.read.parquet(
        run("judge-urls", pages=pages_path, rules_file=rules_file)
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]

    rules_file.write_text(json.dumps([{"verdict": "deny", "host": "test"}]))
    with pytest.raises(ValueError, match="deny"):
        run("judge-urls", pages=pages_path, rules_file=rules_file)
