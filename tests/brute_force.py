"""A plain-Python statement of the claim rules, used to check the Spark jobs.

It reads one document at a time, character by character, from a description of the labels and
values; it is deliberately naive and only suited to small inputs.
"""

from __future__ import annotations

import hashlib
import string
from decimal import Decimal, InvalidOperation

WS = " \t\r\n\f\v"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Labels as steps: a word, SPACE (any white space, or none), or a tuple of alternatives.
SPACE = object()
END = [SPACE, ":", SPACE]
REFERENCE = ["reference", SPACE, (["number"], ["no"], []), *END]
CLAIMANT = [(["claimant", SPACE, (["name"], [])], ["name"]), *END]
DATE = [(["claim", SPACE], []), "date", *END]
AMOUNT = [(["claim", SPACE], []), "amount", *END, (["$"], [])]
REASON = ["reason", SPACE, (["for", SPACE, "claim"], []), *END]


def ends(text: str, at: int, steps: list):
    """Every place where the steps can end if they begin at ``at``, the most taken first."""
    if not steps:
        yield at
        return
    step, rest = steps[0], steps[1:]
    if step is SPACE:
        last = at
        while last < len(text) and text[last] in WS:
            last += 1
        for end in range(last, at - 1, -1):
            yield from ends(text, end, rest)
    elif isinstance(step, tuple):
        for option in step:
            yield from ends(text, at, option + rest)
    elif text.startswith(step, at):
        yield from ends(text, at + len(step), rest)


def labelled(text: str, label: list, value) -> str | None:
    """The value after the first label that has one."""
    lower = text.translate(ASCII_LOWER)
    for at, letter in enumerate(lower):
        if letter in "rcnda":
            for end in ends(lower, at, label):
                if found := value(text, end):
                    return found
    return None


def run_of(characters: str):
    def value(text: str, at: int) -> str:
        end = at
        while end < len(text) and text[end] in characters:
            end += 1
        return text[at:end]
    return value


def shaped(shape: str):
    """Text like ``shape``, where 9 stands for any digit."""
    def value(text: str, at: int) -> str | None:
        found = text[at:at + len(shape)]
        same = len(found) == len(shape) and all(c in string.digits if s == "9" else c == s for c, s in zip(found, shape))
        return found if same else None
    return value


def money(text: str, at: int) -> str:
    whole = run_of(string.digits + ",")(text, at)
    return whole and whole + (shaped(".99")(text, at + len(whole)) or "")


def line(text: str, at: int) -> str:
    return text[at:].split("\n", 1)[0]


def is_document(path: str, length: int) -> bool:
    base = path.rsplit("/", 1)[-1]
    return base.endswith(".pdf") and not base.startswith(("_", ".")) and length > 0


def decode(content: bytes):
    try:
        return content.decode("utf-8").replace("\f", "")
    except UnicodeDecodeError:
        return None


def title(name: str) -> str:
    out, prev_letter = [], False
    for ch in name.lower():
        is_letter = "a" <= ch <= "z"
        out.append(ch.upper() if is_letter and not prev_letter else ch)
        prev_letter = is_letter
    return "".join(out)


def parse(text: str) -> dict:
    ref = labelled(text, REFERENCE, run_of(string.ascii_letters + string.digits + "-"))
    ref = ref.upper() if ref else None
    name = (labelled(text, CLAIMANT, run_of(string.ascii_letters + " \t.'-")) or "").strip(" \t")
    name = title(name) if name else None
    date = labelled(text, DATE, shaped("9999-99-99")) or labelled(text, DATE, shaped("99/99/9999"))
    digits = (labelled(text, AMOUNT, money) or "").replace(",", "")
    try:
        amount = Decimal(digits).quantize(Decimal("0.01")) if digits else None
    except InvalidOperation:
        amount = None
    if amount is not None and len(str(int(amount))) > 16:
        amount = None
    reason = (labelled(text, REASON, line) or "").strip(WS) or None
    amount_text = ""
    if amount is not None:
        amount_text = f"{amount:.2f}"[:-1] if f"{amount:.2f}".endswith("0") else f"{amount:.2f}"
    key_text = "||".join([ref or "", (name or "").lower(), date or "", amount_text])
    return {"reference_no": ref or None, "claimant_name": name, "claim_date": date, "claim_amount": amount,
            "claim_reason": reason, "surrogate_key": hashlib.sha256(key_text.encode("utf-8")).hexdigest()}


def first_policies(register_rows) -> dict:
    best = {}
    for row in register_rows:
        key = (row["reference_no"] or "").strip(WS).upper()
        if not key:
            continue
        if key not in best or row["line_no"] < best[key]["line_no"]:
            best[key] = row
    return best


def reconcile(files_rows, register_rows) -> dict:
    """path -> gold values, from lists of dict rows."""
    docs = [r for r in files_rows if is_document(r["path"], r["length"])]
    silver = []
    for r in docs:
        text = decode(r["content"])
        if text is None:
            continue
        silver.append({"path": r["path"], "ingested_time": r["modificationTime"], **parse(text)})
    silver.sort(key=lambda s: (s["ingested_time"], s["path"]))
    seen = set()
    pol = first_policies(register_rows)
    out = {}
    for s in silver:
        dup = s["surrogate_key"] in seen
        seen.add(s["surrogate_key"])
        p = pol.get(s["reference_no"]) if s["reference_no"] else None
        found = p is not None
        name_ok = active = exceeded = False
        diff = Decimal("0.00")
        if found:
            holder = p["policyholder"]
            name_ok = (s["claimant_name"] is not None and holder is not None
                       and s["claimant_name"].strip(WS).lower() == holder.strip(WS).lower())
            active = (p["policy_status"] or "").strip(WS).lower() == "active"
            limit = p["coverage_limit"] if p["coverage_limit"] is not None else Decimal("0.00")
            amount = s["claim_amount"] if s["claim_amount"] is not None else Decimal("0.00")
            exceeded = amount > limit
            diff = amount - limit
        if dup:
            status = "FLAGGED - DUPLICATE (UNDER REVIEW)"
        elif not found:
            status = "REJECTED - POLICY NOT FOUND"
        elif not active:
            status = "REJECTED - POLICY EXPIRED"
        elif not name_ok:
            status = "REJECTED - CLAIMANT MISMATCH"
        elif exceeded:
            status = "REJECTED - COVERAGE EXCEEDED"
        else:
            status = "APPROVED"
        out[s["path"]] = {**s, "is_duplicate": dup, "is_policy_found": found, "is_name_matched": name_ok,
                          "is_policy_active": active, "is_limit_exceeded": exceeded,
                          "amount_difference": diff, "claim_status": status}
    return out
