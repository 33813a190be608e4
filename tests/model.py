"""Plain-Python model of the log rules, used as a brute-force check in tests.

It processes rows one at a time with the standard json module, so it shares
no code with the Spark jobs.  Only small test tables go through it.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

LAYOUT = re.compile(r"dialogflow_agent/[^/]+/[^/]+/[^/]+/[^/]+\.json")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z")
AGENT_INTENT = re.compile(r'intent_name: "([^"]*)"')
AGENT_SPEECH = re.compile(r'speech: "([^"]*)"')
AGENT_SCORE = re.compile(r"score: ([^\n]*)\n")
RATING = re.compile(r"user feedback ([0-9]?)")
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
_ABSENT = object()


def _strict_loads(text):
    if text is None:
        return _ABSENT
    try:
        return json.loads(text, parse_constant=lambda c: float(c))
    except (ValueError, RecursionError):
        return _ABSENT


def _get(obj, *path):
    """Follow keys/indexes; None when any step is absent, null or mistyped."""
    cur = obj
    for step in path:
        if isinstance(step, int):
            if not isinstance(cur, list) or len(cur) <= step:
                return None
            cur = cur[step]
        else:
            if not isinstance(cur, dict) or step not in cur:
                return None
            cur = cur[step]
        if cur is None:
            return None
    return cur


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, (dict, list)) else str(v)


def _double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def in_layout(source_file):
    return bool(LAYOUT.fullmatch(source_file))


def parse_line(value):
    """Return (reject_reason, row dict or None) for one raw line."""
    env = _strict_loads(value)
    if env is _ABSENT or not isinstance(env, dict):
        return "invalid_json", None
    labels = env.get("labels")
    labels = labels if isinstance(labels, dict) else {}
    ts, trace, tp = _text(env.get("timestamp")), _text(env.get("trace")), _text(env.get("textPayload"))
    lt, rid = _text(labels.get("type")), _text(labels.get("request_id"))
    if None in (ts, trace, tp, lt, rid):
        return "missing_envelope_field", None
    P = tp[tp.index("{"):] if "{" in tp else ""
    row = dict(session=trace, message="", intent="", origin="SITE", timestamp=ts, event="", log_type=lt,
               request_id=rid, sentiment_score=0.0, sentiment_magnitude=0.0, match_confidence=0.0,
               feedback_score=0, ext_shopper_id="undefined", raw_payload=P)
    empty = False
    if lt == "dialogflow_request":
        pj = _strict_loads(P)
        if pj is not _ABSENT:
            qi = pj.get("query_input") if isinstance(pj, dict) else None
            if not isinstance(qi, str):
                return "missing_payload_field", None
            q = _strict_loads(qi)
            if q is not _ABSENT:
                ti = _get(q, "text", "textInputs")
                if isinstance(ti, list) and len(ti) == 0:
                    empty = True
                row["message"] = _text(_get(q, "text", "textInputs", 0, "text")) or ""
                row["event"] = _text(_get(q, "event", "name")) or ""
    elif lt == "conversation_request":
        pj = _strict_loads(P)
        if pj is not _ABSENT:
            if not (isinstance(_get(pj, "queryResult"), dict)
                    and isinstance(_get(pj, "originalDetectIntentRequest", "payload"), dict)):
                return "missing_payload_field", None
            row["message"] = None
            row["event"] = _text(_get(pj, "queryResult", "intent", "displayName")) or ""
            sc = _double(_get(pj, "queryResult", "sentimentAnalysisResult", "queryTextSentiment", "score"))
            row["sentiment_score"] = 0.0 if sc is None else sc
            row["origin"] = _text(_get(pj, "originalDetectIntentRequest", "payload", "origin")) or "SITE"
            u = _text(_get(pj, "originalDetectIntentRequest", "payload", "userId"))
            if u is None:
                row["ext_shopper_id"] = "undefined"
            else:
                s = u.split("&")[0][13:]
                row["ext_shopper_id"] = "undefined" if s == "null" else s
    elif lt == "dialogflow_response":
        intent = AGENT_INTENT.search(P)
        if not intent:
            return "missing_intent", None
        speech, score, rating = AGENT_SPEECH.search(P), AGENT_SCORE.search(P), RATING.search(P)
        row["intent"] = intent[1]
        if speech:
            row["message"] = speech[1]
        if score and NUMBER.fullmatch(score[1]):
            row["match_confidence"] = float(score[1])
        if rating and intent[1] == "User Feedback":
            row["feedback_score"] = int(rating[1] or 0)
    elif lt == "conversation_response":
        pj = _strict_loads(P)
        if pj is _ABSENT:
            return "invalid_payload", None
        fm = _get(pj, "fulfillmentMessages")
        if isinstance(fm, list) and len(fm) == 0:
            empty = True
        tt = _get(pj, "fulfillmentMessages", 0, "text", "text")
        if isinstance(tt, list) and len(tt) == 0:
            empty = True
        row["message"] = _text(_get(pj, "fulfillmentMessages", 0, "text", "text", 0)) or ""
        row["event"] = _text(_get(pj, "followupEventInput", "name")) or ""
    if empty:
        return "empty_array", None
    if not TS.fullmatch(ts):
        return "invalid_timestamp", None
    try:
        datetime.strptime(ts[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return "invalid_timestamp", None
    return None, row


def event_time(ts):
    return datetime.strptime(ts[:19], "%Y-%m-%dT%H:%M:%S")


def micro_time(ts):
    frac = ts[20:-1] if "." in ts else ""
    return event_time(ts) + timedelta(microseconds=int((frac[:6]).ljust(6, "0")))


def parse_table(rows):
    """rows: iterable of (source_file, line_no, value) -> (accepted, rejected)."""
    accepted, rejected = [], []
    for sf, ln, v in rows:
        if not in_layout(sf):
            continue
        reason, row = parse_line(v)
        if reason:
            rejected.append((sf, ln, v, reason))
        else:
            row["source_file"], row["line_no"] = sf, ln
            accepted.append(row)
    return accepted, rejected


def is_customer(r):
    lt = r["log_type"]
    return lt.find("request") > 0 and r["event"] != "WELCOME" and r["message"] != "hi"


def is_fallback(r):
    return r["intent"].find("Fallback") > 0


def order_key(r):
    return (r["timestamp"], r["request_id"], r["log_type"], r["source_file"], r["line_no"])


def py_round3(x):
    v = round(x, 3)
    return 0.0 if v == 0 else v


def _latest(values, none):
    return next(reversed([v for v in values if v != none]), none)


def session_record(rows):
    """Expected record of one session, each field stated on its own."""
    rows = sorted(rows, key=order_key)
    turns = sum(map(is_customer, rows))
    mood = sum(r["sentiment_score"] * r["sentiment_magnitude"] for r in rows)
    return {
        "record_key": "{session}_{timestamp}".format(**rows[0]),
        "timestamp": micro_time(rows[0]["timestamp"]),
        "session_id": rows[0]["session"],
        "num_fallback_triggered": sum(map(is_fallback, rows)),
        "escalated": "customer.support" in {r["intent"] for r in rows},
        "origin": "BM" if "BM" in {r["origin"] for r in rows} else "SITE",
        "conversation_depth": turns,
        "csat": _latest([r["feedback_score"] or -1 for r in rows], -1),
        "sentiment_score": py_round3(mood / turns) if turns else 0.0,
        "ext_shopper_id": _latest([r["ext_shopper_id"] for r in rows], "undefined"),
    }


def session_turns(rows):
    """Expected transcript: a turn is a trigger if the next one, cyclically, is a fallback."""
    rows = sorted(rows, key=order_key)
    same = ("intent", "event", "sentiment_score", "sentiment_magnitude", "match_confidence", "source_file", "line_no")
    return [
        {name: row[name] for name in same}
        | {
            "record_lookup_key": session_record(rows[:1])["record_key"],
            "timestamp": micro_time(row["timestamp"]),
            "customer": row["message"] if is_customer(row) else "",
            "agent": "" if is_customer(row) else row["message"],
            "fallback_trigger": is_fallback(following),
            "turn_no": number,
        }
        for number, (row, following) in enumerate(zip(rows, rows[1:] + rows[:1], strict=True), 1)
    ]


def sessions(accepted):
    groups = defaultdict(list)
    for r in accepted:
        groups[r["session"]].append(r)
    return {s: (session_record(rs), session_turns(rs)) for s, rs in groups.items()}


def gap_groups(accepted, gap=900):
    """{(session, window_start): rows} splitting at event-time gaps >= gap seconds."""
    by_session = defaultdict(list)
    for r in accepted:
        by_session[r["session"]].append(r)
    out = {}
    for s, rs in by_session.items():
        rs = sorted(rs, key=lambda r: event_time(r["timestamp"]))
        start, prev, cur = None, None, []
        for r in rs:
            t = event_time(r["timestamp"])
            if prev is not None and (t - prev).total_seconds() >= gap:
                out[(s, start)] = cur
                cur, start = [], None
            if start is None:
                start = t
            cur.append(r)
            prev = t
        if cur:
            out[(s, start)] = cur
    return out


def isnan(x):
    return isinstance(x, float) and math.isnan(x)


UTC = timezone.utc
