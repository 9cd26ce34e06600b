"""Payload acceptance equals a plain-Python reading of the same rules.

Every payload here is generated for the test (made-up bodies, including
broken JSON on purpose).
"""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelsight.functions import decode_payload

INT64 = (-(2 ** 63), 2 ** 63 - 1)
WHOLE = re.compile(r"-?[0-9]+")


def _whole(value, lo=INT64[0], hi=INT64[1]):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value if lo <= value <= hi else None
    if isinstance(value, str) and WHOLE.fullmatch(value):
        number = int(value)
        return number if lo <= number <= hi else None
    return None


def reference_user(payload: str):
    def no_constants(name):
        raise ValueError(name)
    try:
        body = json.loads(payload, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(body, dict):
        return None
    return _whole(body.get("userId"))


user_ids = st.one_of(
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64),
    st.integers(min_value=0, max_value=10 ** 12).map(str),
    st.sampled_from(["x7", "1.5", "", " 7", "-3", "007", "1e3", "12\n"]),
    st.floats(allow_nan=False, allow_infinity=False),
    st.none(), st.booleans(), st.just({"nested": 1}))

bodies = st.fixed_dictionaries({}, optional={
    "userId": user_ids,
    "videoCategory": st.one_of(st.none(), st.text(max_size=8)),
    "likeType": st.one_of(st.none(), st.integers(-2, 3), st.sampled_from(["1", "x"])),
    "viewingTime": st.one_of(st.none(), st.floats(-5, 1e6), st.integers(0, 10 ** 6))})


@st.composite
def payloads(draw):
    text = json.dumps(draw(bodies))
    damage = draw(st.sampled_from(["none", "cut", "single_quotes", "trailing", "spaces", "array", "nan",
                                  "junk_object", "extra_brace", "second", "second_comma",
                                  "bracket", "bracket_junk", "bracket_second"]))
    if damage == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "single_quotes":
        text = text.replace('"', "'")
    elif damage == "trailing":
        text += " junk"
    elif damage == "spaces":
        text = f"\n  {text}\t"
    elif damage == "array":
        text = f"[{text}]"
    elif damage == "junk_object":
        text += " junk }"
    elif damage == "extra_brace":
        text += "}"
    elif damage == "second":
        text += text
    elif damage == "second_comma":
        text += ", " + text
    elif damage == "bracket":
        text += "]"
    elif damage == "bracket_junk":
        text += "] junk"
    elif damage == "bracket_second":
        text += "],[1"
    elif damage == "nan":
        text = '{"userId": NaN}'
    return text


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=20, max_size=40))
def test_acceptance_matches_a_python_reading(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, payload string")
    got = {r["i"]: r["u"] for r in df.select("i", decode_payload("payload")["user_id"].alias("u")).collect()}
    for i, payload in enumerate(batch):
        assert got[i] == reference_user(payload), payload
