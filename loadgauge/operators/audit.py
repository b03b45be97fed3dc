"""Audit of generated JMeter test plans: the first failed check of each plan.

Checks, in order: (1) the text starts with an XML declaration, (2) it ends
with the closing ``jmeterTestPlan`` tag, (3) it is well-formed XML, (4) the
root element is ``jmeterTestPlan`` in no namespace, (5) it does not use the
auth-token placeholder when the plan has no authentication, (6) no sampler
domain starts with ``http``.  Checks 3 and 4 need an XML parser: Spark's XML
functions either fail the task on malformed input or accept a second root,
so one Arrow-batched Python function answers them; the rest are JVM string
tests.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from loadgauge.functions.text import strip_fences

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_TAG = "jmeterTestPlan"
AUTH_PLACEHOLDER = "${AUTH_TOKEN}"
URL_DOMAIN_MARKER = '<stringProp name="HTTPSampler.domain">http'

# Parts that every plan should have, and what marks the names a plan defines.
EXPECTED_PARTS = ("ThreadGroup", "ConfigTestElement", "CookieManager", "CacheManager", "HeaderManager", "HTTPSamplerProxy",
                  "ConstantTimer", "ResponseAssertion", "ResultCollector")
NAME_LISTS = ("refname", "referenceNames", "variableNames")
VARIABLE = re.compile(r"\$\{([^${}]+)\}")


def xml_check(text):
    """0 when ``text`` is well-formed with a bare jmeterTestPlan root, else 3 or 4."""
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return 3
    return 0 if root.tag == ROOT_TAG else 4


@pandas_udf(T.IntegerType())
def _xml_checks(text: pd.Series) -> pd.Series:
    return pd.Series([xml_check(t) for t in text], dtype="int32")


def plan_text(content: Column) -> Column:
    """The plan in a stored reply: without code fences and outer white space."""
    return F.regexp_replace(strip_fences(F.coalesce(content, F.lit("")), trim=False), r"^\s+|\s+$", "")


def failed_frame(text: Column) -> Column:
    """The first failed check of a plan's start and end, else null."""
    return F.when(~text.startswith("<?xml"), 1).when(~text.endswith(f"</{ROOT_TAG}>"), 2)


def jmx_audit(plans: DataFrame) -> DataFrame:
    """Validity and first failed check (null when all pass) of every plan."""
    staged = plans.select("doc_id", "auth_type", plan_text(F.col("content")).alias("t"))
    no_auth = F.coalesce(F.col("auth_type"), F.lit("none")) == "none"
    structural = failed_frame(F.col("t"))
    xml = F.when(structural.isNull(), _xml_checks(F.col("t")))
    failed = (F.when(structural.isNotNull(), structural)
              .when(xml > 0, xml)
              .when(F.col("t").contains(AUTH_PLACEHOLDER) & no_auth, 5)
              .when(F.col("t").contains(URL_DOMAIN_MARKER), 6))
    return staged.select("doc_id", failed.isNull().alias("valid"), failed.cast("int").alias("failed_check"))


def _names(text: str | None) -> set[str]:
    return {name.strip() for name in re.split("[,;]", text or "")} - {""}


def plan_gaps(text: str) -> tuple[int, list[str], list[str]] | None:
    """Requests, missing parts and undefined variables of a plan; None if it is no well-formed plan."""
    if xml_check(text):
        return None
    root = ET.fromstring(text)
    tags, used, defined = [], set(), set()
    for element in root.iter():
        tags.append(element.tag)
        # Text behind a child belongs to the element around it.
        for value in (element.text, element.tail, *element.attrib.values()):
            used.update(VARIABLE.findall(value or ""))
        if element.tag == "stringProp" and element.get("name", "").endswith(NAME_LISTS):
            defined |= _names(element.text)
        if element.tag == "elementProp" and element.get("elementType") == "Argument":
            defined |= {(p.text or "").strip() for p in element.iter("stringProp") if p.get("name") == "Argument.name"}
    return (tags.count("HTTPSamplerProxy"), [part for part in EXPECTED_PARTS if part not in tags],
            sorted(name for name in used - defined if not name.startswith("__")))


def _plan_gaps(texts: pd.Series) -> pd.DataFrame:
    rows = [plan_gaps(text) or (None, None, None) for text in texts]
    return pd.DataFrame(rows, columns=["requests", "missing_parts", "undefined_variables"]).astype({"requests": "Int64"})


def find_gaps(plans: DataFrame) -> DataFrame:
    """What each well-formed plan lacks: parts it should have, and variables that it uses but never defines.

    Plans that fail one of the first four checks have no row.  Variables are
    defined by user arguments and by the names that extractors and data files
    fill; ``${__name()}`` is a function.  Disabled elements count.
    """
    gaps = F.pandas_udf(_plan_gaps, "requests long, missing_parts array<string>, undefined_variables array<string>")
    framed = plans.select("doc_id", plan_text(F.col("content")).alias("t")).where(failed_frame(F.col("t")).isNull())
    return framed.select("doc_id", gaps("t").alias("gaps")).select("doc_id", "gaps.*").where("requests is not null")
