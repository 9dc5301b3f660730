"""Test that credentials are masked and similar non-secrets are not. All credentials are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from movemerit.llm.secrets import (
    fit_secrets,
    list_candidates,
    mask_secrets,
    scan_secrets,
    score_findings,
)
from movemerit.llm.starter_findings import generate_starter_findings
from tests.builders import collect_by_key
from tests.comparison import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    with_clashing_columns,
)

RNG = random.Random(1)


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(RNG.choices(alphabet, k=length))


def random_hex(length):
    return random_string(length, "0123456789abcdef")


@pytest.fixture(scope="module")
def model(spark):
    return fit_secrets(generate_starter_findings(spark))


def test_masks_corpus_without_udfs_or_shuffles(corpus, corpus_texts, model):
    masked = mask_secrets(corpus, model, "source")
    secret_pattern = re.compile(r'(?i)(?<=")[0-9a-f]{40}(?=")')
    expected = {
        doc_id: secret_pattern.sub("[SECRET]", text)
        for doc_id, text in corpus_texts.items()
    }
    assert collect_by_key(masked, "doc_id", "text") == expected != corpus_texts
    assert not re.search("Python|Arrow|Exchange|UDF", get_physical_plan(masked))


def test_masks_secrets_without_false_positives(documents, model):
    pem_boundary = "-" * 5 + "{} RSA PRIVATE KEY" + "-" * 5
    secrets = {
        'SERVICE_TOKEN="{}"': random_string(36),
        "export API_KEY={}\n": random_hex(32),
        "pasted {} by mistake": "gh" + "p_" + random_string(36),
        "mysql://admin:{}@db.example.com/shop": "Tr7!" + random_string(8),
        '{{"password": "{}"}}': "Winter2031!",
        "-H 'Authorization: Bearer {}'": random_string(40),
        "key file:\n{}\nend": "\n".join(
            [
                pem_boundary.format("BEGIN"),
                random_string(64),
                pem_boundary.format("END"),
            ]
        ),
    }
    non_secrets = [
        f"fixed in commit {random_hex(40)} yesterday",
        f'sha256 = "{random_hex(64)}"',
        'api_key = "YOUR_API_KEY_GOES_HERE"',
        'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "password = config.database_password",
        "a Donaudampfschifffahrtsgesellschaft and an AbstractRequestHandlerFactory",
        "see https://example.com/library/getting-started/index and call 4111111111111111",
    ]
    texts = [
        *(template.format(value) for template, value in secrets.items()),
        *non_secrets,
    ]
    masked = (
        mask_secrets(documents(enumerate(texts)), model).orderBy("doc_id").collect()
    )
    assert [row.text for row in masked] == [
        *(template.format("[SECRET]") for template in secrets),
        *non_secrets,
    ]


def test_model_learns_path_features_from_reviewed_findings(documents):
    docs = documents(
        {n: f'é token = "{random_hex(32)}"' for n in range(200)}
    ).withColumn(
        "file",
        F.when(F.col("doc_id") % 2 == 0, "tests/sample.py").otherwise("deploy/.env"),
    )
    findings = list_candidates(docs.filter("doc_id < 150"), "file")
    reviewed = findings.withColumn("is_secret", F.col("path").startswith("deploy"))
    scanned = scan_secrets(docs.filter("doc_id >= 150"), fit_secrets(reviewed), "file")
    assert collect_by_key(scanned, "doc_id", "n_secrets") == {
        n: n % 2 for n in range(150, 200)
    }


def test_candidates_report_character_offsets(documents):
    text = " 🙂 ".join(random_hex(20 + n) for n in range(5))
    rows = list_candidates(documents([(1, text), (1, text), (2, None)])).collect()
    assert sorted((row.start, row.value) for row in rows) == [
        (match.start(), match.group()) for match in re.finditer(r"\w+", text)
    ]


def test_scored_findings_report_secret_offsets(documents, model):
    secret = random_hex(40)
    text = f'see commit {random_hex(40)} of last week,\nwhich sets token = "{secret}"'
    docs = documents({1: text})
    rows = score_findings(list_candidates(docs), model).collect()
    assert len(rows) == 2
    assert [row.start for row in rows if row.secret_score >= 0.5] == [
        text.index(secret)
    ]
    assert (
        max(row.secret_score for row in rows)
        == scan_secrets(docs, model).first().secret_score
    )


def test_score_findings_handles_null_empty_and_duplicate_values(spark, model):
    rows = [
        (value, None, None) for value in (None, "", *["ghp_" + random_string(36)] * 2)
    ]
    schema = "value string, before string, after string"
    findings = with_clashing_columns(spark.createDataFrame(rows, schema))
    scored = score_findings(findings, model)
    null_score, empty_score, token_score, duplicate_score = (
        row.secret_score for row in scored.collect()
    )
    assert null_score == empty_score == 0 and token_score == duplicate_score > 0.5
    assert_passed_through(scored)
    assert score_findings(findings.limit(0), model).collect() == []


def test_scan_secrets_handles_edge_case_rows(documents, model):
    many_secrets_text = "\n".join(f'token = "{random_hex(40)}"' for _ in range(3000))
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (None, many_secrets_text),
        (None, many_secrets_text),
    ]
    docs = with_clashing_columns(documents(rows)).withColumn("file", F.lit(None))
    scanned = scan_secrets(docs, model, "file")
    for row in scanned.collect():
        if row.doc_id is None:
            assert (row.n_secrets, row.text) == (
                3000,
                "\n".join(['token = "[SECRET]"'] * 3000),
            )
        else:
            assert (row.n_secrets, row.text) == (0, EDGE_CASE_TEXTS[row.doc_id])
    assert_passed_through(scanned)
    assert scan_secrets(documents({}), model).collect() == []


def test_masks_all_candidates_when_training_set_is_empty(documents):
    findings = list_candidates(documents({})).withColumn("is_secret", F.lit(True))
    masked = mask_secrets(documents({1: f"a {'b' * 20}"}), fit_secrets(findings))
    assert masked.first().text == "a [SECRET]"
