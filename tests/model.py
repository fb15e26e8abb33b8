"""A plain sequential model of the desk and profile logs, for tests.

It applies requests one at a time in order over Python dictionaries, the
straightforward way, so that the distributed implementation can be checked
against it.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import duckdb

CENT = Decimal("0.01")
LIMIT = Decimal("99999999.99")


def _rows(root, sql):
    con = duckdb.connect()
    for name in ["room_type", "room", "guest", "staff", "booking", "room_service", "desk_command", "profile_change"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _days(a, b):
    us = (b - a) // datetime.timedelta(microseconds=1)
    d = abs(us) // 86_400_000_000
    return d if us >= 0 else -d


def _round_half_away(x):
    if x is None:
        return None
    return x.quantize(Decimal("1"), rounding="ROUND_HALF_UP").quantize(CENT)


class Desk:
    def __init__(self, root=None, data=None):
        """State from the tables under ``root``, or from ``data``: a dict of
        row-dict lists keyed by table name."""
        if data is None:
            data = {n: _rows(root, f"SELECT DISTINCT * FROM {n}")
                    for n in ["room_type", "room", "guest", "staff", "booking", "room_service"]}
        self.rate = {r["room_type"].lower(): r["daily_cost"] for r in data["room_type"]}
        self.rooms = {r["room_num"]: dict(r) for r in data["room"]}
        self.guests = {r["guest_id"] for r in data["guest"]}
        self.staff = {r["staff_id"]: r["position"] for r in data["staff"]}
        self.bookings = {r["booking_id"]: dict(r) for r in data["booking"]}
        self.services = {r["service_id"]: dict(r) for r in data["room_service"]}
        self.next_service = max(self.services, default=0)
        self.svc_by_booking = {}
        for s in self.services.values():
            if s["booking_id"] is not None:
                self.svc_by_booking.setdefault(s["booking_id"], []).append(s["service_cost"])
        self.open_by_room = {}
        for b in self.bookings.values():
            if b["check_out"] is None and b["room_num"] is not None:
                self.open_by_room.setdefault(b["room_num"], set()).add(b["booking_id"])

    def bill_total(self, bid):
        b = self.bookings[bid]
        room = self.rooms.get(b["room_num"])
        if room is None or room["room_type"] is None or room["room_type"].lower() not in self.rate:
            return None
        if b["check_out"] is None or b["misc_charges"] is None:
            return None
        rc = Decimal(_days(b["check_in"], b["check_out"]) + 1) * self.rate[room["room_type"].lower()]
        svc = sum((c for c in self.svc_by_booking.get(bid, []) if c is not None), Decimal("0"))
        return (rc + svc + b["misc_charges"]).quantize(CENT)

    def apply(self, c):
        op, bid = c["op"], c["booking_id"]
        out = {"status": "OK", "service_id": None, "total_charges": None, "misc_after": None}
        if op == "check_in":
            room = self.rooms.get(c["room_num"])
            if room is None:
                out["status"] = "ROOM_NOT_FOUND"
            elif room["room_status"] is True:
                out["status"] = "ROOM_NOT_EMPTY"
            elif room["room_status"] is None:
                out["status"] = "ROOM_STATUS_UNKNOWN"
            elif c["guest_id"] is not None and c["guest_id"] not in self.guests:
                out["status"] = "GUEST_NOT_FOUND"
            elif bid is None or bid in self.bookings:
                out["status"] = "INVALID_VALUE"
            else:
                self.bookings[bid] = {"booking_id": bid, "room_num": c["room_num"], "guest_id": c["guest_id"],
                                      "check_in": c["ts"], "check_out": None, "misc_charges": Decimal("0.00")}
                self.open_by_room.setdefault(c["room_num"], set()).add(bid)
                room["room_status"] = True
        elif op == "check_out":
            b = self.bookings.get(bid)
            if b is None or b["check_out"] is not None:
                out["status"] = "BOOKING_NOT_OPEN"
            else:
                b["check_out"] = c["ts"]
                opened = self.open_by_room.get(b["room_num"], set())
                opened.discard(bid)
                if b["room_num"] in self.rooms:
                    self.rooms[b["room_num"]]["room_status"] = bool(opened)
                out["total_charges"] = self.bill_total(bid)
        elif op == "cancel":
            b = self.bookings.get(bid)
            if b is None:
                out["status"] = "BOOKING_NOT_FOUND"
            elif bid in self.svc_by_booking:
                out["status"] = "BOOKING_HAS_SERVICES"
            else:
                del self.bookings[bid]
                if b["check_out"] is None:
                    self.open_by_room.get(b["room_num"], set()).discard(bid)
                    if b["room_num"] in self.rooms:
                        self.rooms[b["room_num"]]["room_status"] = False
        elif op == "service":
            if c["staff_id"] is None or self.staff.get(c["staff_id"]) is None:
                out["status"] = "STAFF_NOT_ACTIVE"
            elif c["description"] is None or len(c["description"]) > 255:
                out["status"] = "INVALID_VALUE"
            elif bid is not None and bid not in self.bookings:
                out["status"] = "BOOKING_NOT_FOUND"
            else:
                self.next_service += 1
                cost = _round_half_away(c["amount"])
                self.services[self.next_service] = {"service_id": self.next_service, "description": c["description"],
                                                    "staff_id": c["staff_id"], "booking_id": bid, "service_cost": cost}
                if bid is not None:
                    self.svc_by_booking.setdefault(bid, []).append(cost)
                out["service_id"] = self.next_service
                out["service_cost"] = cost
        elif op == "misc":
            b = self.bookings.get(bid)
            if b is None or b["check_out"] is not None:
                out["status"] = "BOOKING_NOT_OPEN"
            else:
                if b["misc_charges"] is None or c["amount"] is None:
                    b["misc_charges"] = None
                else:
                    b["misc_charges"] = b["misc_charges"] + c["amount"]
                    assert abs(b["misc_charges"]) <= LIMIT
                out["misc_after"] = b["misc_charges"]
        return out


def desk_log(root, ops=None, order="seq"):
    where = "" if ops is None else "WHERE op IN (" + ", ".join(f"'{o}'" for o in ops) + ")"
    return _rows(root, f"SELECT DISTINCT * FROM desk_command {where} ORDER BY {order}")


def replay_model(root, ops=None):
    desk = Desk(root)
    outcomes = {}
    for c in desk_log(root, ops):
        outcomes[c["seq"]] = dict(c, **desk.apply(c))
    return outcomes, desk


def stream_model(root):
    """Arrival order (received_at, seq), repeated seq once, LATE per room."""
    desk = Desk(root)
    last = {}
    outcomes = {}
    for c in desk_log(root, None, order="received_at, seq"):
        room = c["room_num"]
        if room is not None and room in last and c["seq"] < last[room]:
            outcomes[c["seq"]] = dict(c, status="LATE")
        else:
            outcomes[c["seq"]] = dict(c, **desk.apply(c))
        if room is not None:
            last[room] = max(last.get(room, c["seq"]), c["seq"])
    return outcomes, desk


PERSON = ["email", "fname", "minit", "lname", "phone", "gender", "bdate", "address"]
WIDTH = {"email": 50, "fname": 50, "lname": 50, "minit": 1, "gender": 1, "address": 255, "position": 30}
REQUIRED = ["email", "fname", "lname", "phone", "gender", "address"]


def _breaks(r, fields, require):
    if r["phone"] is not None and len(str(r["phone"])) != 10:
        return True
    if any(r[f] is not None and f in WIDTH and len(r[f]) > WIDTH[f] for f in fields):
        return True
    return require and any(r[f] is None for f in REQUIRED)


def profile_model(root, actions=None):
    tables = {"guest": {r["guest_id"]: dict(r) for r in _rows(root, "SELECT * FROM guest")},
              "staff": {r["staff_id"]: dict(r) for r in _rows(root, "SELECT * FROM staff")}}
    top = {k: max(v, default=0) for k, v in tables.items()}
    where = "" if actions is None else "WHERE action IN (" + ", ".join(f"'{a}'" for a in actions) + ")"
    outcomes = {}
    for r in _rows(root, f"SELECT DISTINCT * FROM profile_change {where} ORDER BY seq"):
        verb, kind = r["action"].split("_", 1)
        fields = PERSON + (["position"] if kind == "staff" else [])
        key = f"{kind}_id"
        out = {"seq": r["seq"], "action": r["action"], "status": "OK", "guest_id": None, "staff_id": None}
        if verb == "insert":
            if _breaks(r, fields, True):
                out["status"] = "INVALID_VALUE"
            else:
                top[kind] += 1
                tables[kind][top[kind]] = dict({f: r[f] for f in fields}, **{key: top[kind]})
                out[key] = top[kind]
        else:
            target = r[key]
            if _breaks(r, fields, False):
                out["status"] = "INVALID_VALUE"
            elif target is None or target not in tables[kind]:
                out["status"] = "KEY_NOT_FOUND"
            else:
                for f in fields:
                    if r[f] is not None:
                        tables[kind][target][f] = r[f]
                out[key] = target
        out["given"] = r[key]
        outcomes[r["seq"]] = out
    return outcomes, tables
