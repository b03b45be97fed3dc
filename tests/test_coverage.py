"""Operations against labels: every label tried on every operation, for rows made up for the test."""

import datetime as dt
import itertools
import json
from collections import defaultdict

from loadgauge.operators import coverage

OPERATIONS = ["GET /users", "GET /users/{id}", "GET /users/{id}/orders", "GET /users/me", "GET /{any}/{id}", "GET /users/{id}.json", "DELETE /users/{id}",
              "GET /a:b/{x}", "GET /1:a/{x}/b", "GET /", "GET /{a}{b}"]
LABELS = ["GET /users", "GET /users/7", "GET /users/me", "GET /users/", "GET /users/{id}", "GET /Users/7", "GET /users/7/orders", "GET /x/y", "GET /users/7.json",
          "GET /a:b/z", "GET /1:a/q/b", "GET /", "get /users/7", "GET /users/7/orders/", "GET  /users/7", "home", "", "GET /users/{id}.json", "//", "GET /zz"]


def fits(operation, label):
    a, b = operation.split("/"), label.split("/")
    free = lambda part: part[:1] == "{" and part[-1:] == "}" and not set(part[1:-1]) & set("{}")
    return len(a) == len(b) and all(x == y or (free(x) and y) for x, y in zip(a, b))


def expected_hits(services, labels):
    for (service, operations), label in itertools.product(services.items(), labels):
        for operation in [label] if label in operations else operations:
            if fits(operation, label):
                yield service, operation, label


def test_labels_hit_operations(spark):
    services = {"all": OPERATIONS, "few": OPERATIONS[1:3], "none": []}
    operations = spark.createDataFrame([(s, o) for s, os in services.items() for o in os], "service string, operation string")
    found = coverage.match_labels(spark.createDataFrame([(x,) for x in LABELS], "label string"), operations).collect()
    assert sorted(map(tuple, found)) == sorted(expected_hits(services, LABELS))


def openapi(*operations):
    paths = defaultdict(dict)
    for operation in operations:
        method, path = operation.split(" ", 1)
        paths[path][method.lower()] = {}
    return json.dumps({"paths": paths})


def test_coverage_of_the_last_readable_document(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    docs = spark.createDataFrame([
        ("old", "shop", "openapi_json", openapi("GET /old"), day(1)), ("new", "shop", "openapi_json", openapi("GET /users/{id}", "GET /users/me", "PUT /users"), day(2)),
        ("cut", "shop", "openapi_json", '{"paths": {', day(3)), ("a", "pay", "openapi_yaml", "paths: {/old: {get: {}}}", day(1)),
        ("b", "pay", "openapi_yaml", "paths: {/users/{id}: {get: {}}}".replace("/users/{id}", "'/users/{id}'"), day(1)),
        ("p", "rpc", "proto", "service S {}", day(1)), ("e", "bare", "openapi_json", "{}", day(1))],
        "doc_id string, service string, kind string, content string, fetched_at timestamp")
    clean = spark.createDataFrame([(1, "GET /users/7?page=2?x"), (1, "GET /users/8"), (1, "GET /users/8"), (2, "GET /users/7"), (2, "GET /users/me"),
                                   (3, None), (3, "other")], "file_id long, label string")
    assert sorted(map(tuple, coverage.api_test_coverage(docs, clean).collect())) == [
        ("pay", "b", "GET /users/{id}", 5, 2), ("shop", "new", "GET /users/me", 1, 1), ("shop", "new", "GET /users/{id}", 4, 2),
        ("shop", "new", "PUT /users", 0, 0)]
    assert coverage.api_test_coverage(docs, clean.limit(0)).count() == 4
    assert coverage.api_test_coverage(docs.limit(0), clean).count() == 0
