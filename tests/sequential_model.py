"""Straightforward one-command-at-a-time models of the command logs.

They hold the whole state in Python dictionaries and apply each command in
``seq`` order, one request after another.  Tests compare the set-based Spark
jobs with them.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

PLAIN = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$", re.ASCII)


def typed_price(text):
    if text is None or not PLAIN.match(text):
        return None
    value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(100_000_000) else None


def replay_watch(commands, profile_ids, products, watchlist, actions):
    """commands: dicts of watch_command; products: {id: link}; watchlist: {(user, id): (target, notify)}."""
    by_link = {link: pid for pid, link in products.items()}
    links = dict(products)
    watches = dict(watchlist)
    outcomes = {}
    next_id = [10**15]
    seen = set()
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["seq"] in seen or c["action"] not in actions:
            continue
        seen.add(c["seq"])
        seq, user, action = c["seq"], c["user_id"], c["action"]
        known = user in profile_ids
        if action == "track":
            link = c["product_link"]
            if not known:
                outcomes[seq] = ("rejected", None)
            elif link in by_link:
                pid = by_link[link]
                if (user, pid) in watches:
                    outcomes[seq] = ("already_tracked", None)
                else:
                    watches[(user, pid)] = (None, False)
                    outcomes[seq] = ("added_watch", None)
            else:
                name, price = c["product_name"], typed_price(c["latest_price"])
                if link is None or name is None or len(name) > 255 or price is None:
                    outcomes[seq] = ("rejected", None)
                else:
                    next_id[0] += 1
                    pid = next_id[0]
                    by_link[link] = pid
                    links[pid] = link
                    watches[(user, pid)] = (None, False)
                    outcomes[seq] = ("new_product", None)
        elif action in ("untrack", "remove"):
            if not known:
                outcomes[seq] = ("rejected", False)
                continue
            if action == "remove":
                pid = c["tracked_product_id"]
                if pid not in links:
                    outcomes[seq] = ("not_found", False)
                    continue
            else:
                pid = by_link.get(c["product_link"])
                if pid is None:
                    outcomes[seq] = ("removed", False)
                    continue
            watches.pop((user, pid), None)
            if not any(p == pid for (_, p) in watches):
                del by_link[links.pop(pid)]
                outcomes[seq] = ("removed", True)
            else:
                outcomes[seq] = ("removed", False)
        elif action == "update":
            target, notify = c["target_price"], c["notify"]
            if target is None and notify is None:
                outcomes[seq] = ("rejected", None)
                continue
            key = (user, c["tracked_product_id"])
            if key in watches:
                old_t, old_n = watches[key]
                watches[key] = (target if target is not None else old_t,
                                notify if notify is not None else old_n)
            outcomes[seq] = ("updated", None)
    final = {(u, links[p]): v for (u, p), v in watches.items()}
    return outcomes, final


def replay_sessions(events, profile_names):
    """Accepted sign-ups and the sessions left after replaying account events in seq order."""
    names = set(profile_names)
    accepted = {}
    sessions = {}
    seen = set()
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        if e["action"] == "signup":
            name = e["username"]
            if name is not None and name not in names:
                names.add(name)
                accepted[name] = (e["full_name"] or None, e["event_at"])
        elif e["action"] == "login":
            name = e["username"]
            if name in names:
                for sid in [s for s, v in sessions.items() if v[0] == name]:
                    del sessions[sid]
                sessions[e["session_id"]] = (name, e["event_at"], e["event_at"] + dt.timedelta(days=7))
        elif e["action"] == "logout":
            s = sessions.get(e["session_id"])
            if s is not None and s[2] >= e["event_at"]:
                del sessions[e["session_id"]]
    return accepted, sessions
