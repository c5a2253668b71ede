"""Structuring raw web-server lines into typed request rows.

Two layouts are recognised, each as one anchored regular expression over the
whole line, so a truncated line or one with trailing bytes never half-parses:

* combined: ``IP - USER [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD PATH HTTP/1.1" STATUS BYTES "REF" "AGENT" SECONDS``
* edge:     ``yyyy-MM-ddTHH:mm:ss+hh:mm IP METHOD PATH STATUS BYTES Nms``

Parsing is a projection (no shuffle). Enrichment with address blocks is a
broadcast equi-join on the address's /16 (IPv4) or /48 (IPv6) prefix plus a
range check, and user-agent classification evaluates the caller's rule table as
one expression, so neither step shuffles the request rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.net import ipv4_number, ipv6_prefix48

COMBINED_LINE = (
    r'^(\S+) - (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"([A-Z]+) (\S+) HTTP/1\.1" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)\z'
)
EDGE_LINE = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):(\d{2}) (\S+) ([A-Z]+) (\S+) "
    r"(\d{3}) (\d+|-) (\d+)ms\z"
)

# English month abbreviations of the combined layout.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

REQUEST_COLUMNS = [
    "log_id", "event_ts", "received_at", "host", "client_ip", "method", "url_path", "query_string",
    "status", "bytes", "response_ms", "referrer", "user_agent", "country_code", "asn",
    "agent_name", "os_name", "device",
]


def _month_number(abbrev: Column) -> Column:
    m = F.create_map(*[x for i, name in enumerate(MONTHS) for x in (F.lit(name), F.lit(i + 1))])
    return m[abbrev]


def parse_lines(lines: DataFrame, message: str = "message") -> DataFrame:
    """Add the typed request fields and a ``_reject`` reason (null when the line parses).

    Each layout is matched once: its groups are captured into one delimited string
    and split, then both layouts fill the same intermediate columns, so the typed
    fields are built from one small set of expressions.
    """
    msg = F.col(message)
    sep = "\u0001"
    cg = F.split(F.regexp_replace(msg, COMBINED_LINE, sep.join(f"${i}" for i in range(1, 19))), sep)
    eg = F.split(F.regexp_replace(msg, EDGE_LINE, sep.join(f"${i}" for i in range(1, 16))), sep)
    # a generator keeps later filters above it, which would otherwise repeat the matching for each use of a field
    groups = F.struct(F.when(msg.rlike(COMBINED_LINE), cg).alias("_cg"), F.when(msg.rlike(EDGE_LINE), eg).alias("_eg"))
    staged = lines.select("*", F.inline(F.array(groups)))
    c, e = F.col("_cg"), F.col("_eg")
    is_c = c.isNotNull()

    def pick(ci: int | None, ei: int | None) -> Column:
        cv = c[ci - 1] if ci else F.lit(None).cast("string")
        ev = e[ei - 1] if ei else F.lit(None).cast("string")
        return F.when(is_c, cv).otherwise(ev)

    staged = staged.select(
        "*",
        pick(5, 1).alias("_y"), F.when(is_c, _month_number(c[3])).otherwise(e[1].cast("int")).alias("_mo"),
        pick(3, 3).alias("_d"), pick(6, 4).alias("_h"), pick(7, 5).alias("_mi"), pick(8, 6).alias("_s"),
        pick(9, 7).alias("_sign"), pick(10, 8).alias("_oh"), pick(11, 9).alias("_om"),
        pick(1, 10).alias("client_ip"), pick(12, 11).alias("method"), pick(13, 12).alias("_target"),
        pick(14, 13).alias("_status"), pick(15, 14).alias("_bytes"),
        F.when(is_c, c[17].cast("double") * F.lit(1000.0)).otherwise(e[14].cast("double")).alias("response_ms"),
        F.when(is_c & (c[15] != "-"), c[15]).alias("referrer"),
        F.when(is_c & (c[16] != "-"), c[16]).alias("user_agent"),
    )
    local = F.try_make_timestamp_ntz(
        F.col("_y").cast("int"), F.col("_mo").cast("int"), F.col("_d").cast("int"), F.col("_h").cast("int"),
        F.col("_mi").cast("int"), F.col("_s").cast("decimal(8,6)"),
    )
    offset_s = F.when(F.col("_sign") == "-", F.lit(-1)).otherwise(F.lit(1)) * (F.col("_oh").cast("int") * 3600 + F.col("_om").cast("int") * 60)
    valid_offset = (F.col("_oh").cast("int") <= 23) & (F.col("_om").cast("int") <= 59)
    event_ts = F.when(valid_offset, local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset_s.cast("decimal(18,6)")))
    target = F.col("_target")
    out = staged.withColumns({
        "event_ts": event_ts,
        "url_path": F.try_url_decode(F.replace(F.substring_index(target, "?", 1), F.lit("+"), F.lit("%2B"))),
        "query_string": F.when(F.instr(target, "?") > 0, F.substring(target, F.instr(target, "?") + 1, 1 << 30)),
        "status": F.col("_status").cast("int"),
        "bytes": F.when(F.col("_bytes") != "-", F.col("_bytes").try_cast("long")),
    })
    layout_ok = is_c | F.col("_eg").isNotNull()
    reason = (
        F.when(~layout_ok, F.lit("unrecognised layout"))
        .when(F.col("event_ts").isNull(), F.lit("invalid timestamp"))
        .when(F.col("url_path").isNull(), F.lit("invalid path encoding"))
        .when((F.col("_bytes") != "-") & F.col("bytes").isNull(), F.lit("invalid bytes"))
    )
    helpers = ["_cg", "_eg", "_y", "_mo", "_d", "_h", "_mi", "_s", "_sign", "_oh", "_om", "_target", "_status", "_bytes"]
    return out.withColumn("_reject", reason).drop(*helpers)


def enrich_networks(
    requests: DataFrame, blocks: DataFrame, ip: str = "client_ip", fields: tuple[str, ...] = ("country_code", "asn")
) -> DataFrame:
    """Attach ``fields`` of the address block containing each address.

    Blocks never overlap. IPv4 blocks of /16 or longer and IPv6 /48 blocks are keyed
    by their prefix bucket; the request side is probed without a shuffle.
    """
    is_v6 = F.col("network").contains(":")
    # Built in named steps so each parsed value is computed once.
    v4 = blocks.filter(~is_v6).select(
        F.substring_index("network", "/", 1).alias("_addr"), F.substring_index("network", "/", -1).cast("int").alias("_bits"), *fields
    )
    v4 = v4.withColumn("_n", ipv4_number(F.col("_addr"))).withColumn("_size", F.shiftleft(F.lit(1).cast("long"), 32) / F.pow(F.lit(2.0), F.col("_bits")))
    v4 = v4.withColumn("_size", F.col("_size").cast("long")).withColumn("_lo", F.floor(F.col("_n") / F.col("_size")).cast("long") * F.col("_size"))
    v4 = v4.withColumn("_hi", F.col("_lo") + F.col("_size") - 1)
    v4 = v4.select(
        F.lit(4).alias("_fam"),
        F.explode(F.sequence(F.shiftright("_lo", 16), F.shiftright("_hi", 16))).alias("_bucket"),
        "_lo", "_hi", *fields,
    )
    v6 = blocks.filter(is_v6).select(
        F.lit(6).alias("_fam"),
        ipv6_prefix48(F.substring_index(F.col("network"), "/", 1)).alias("_bucket"),
        F.lit(None).cast("long").alias("_lo"),
        F.lit(None).cast("long").alias("_hi"),
        *fields,
    )
    # A fixed lookup: Catalyst broadcasts it when its estimated size is under the
    # broadcast threshold and plans a shuffle join otherwise.
    lookup = v4.unionByName(v6).withColumnRenamed("_fam", "_lfam")

    addr = F.col(ip)
    keyed = requests.withColumn("_num", F.when(~addr.contains(":"), ipv4_number(addr)))
    keyed = keyed.withColumns(
        {
            "_fam": F.when(addr.contains(":"), F.lit(6)).when(F.col("_num").isNotNull(), F.lit(4)),
            "_rbucket": F.when(addr.contains(":"), ipv6_prefix48(addr)).otherwise(F.shiftright(F.col("_num"), 16)),
        }
    )
    cond = (
        (F.col("_fam") == F.col("_lfam"))
        & (F.col("_rbucket") == F.col("_bucket"))
        & ((F.col("_lfam") == 6) | F.col("_num").between(F.col("_lo"), F.col("_hi")))
    )
    joined = keyed.join(lookup, cond, "left")
    return joined.drop("_num", "_rbucket", "_bucket", "_lo", "_hi", "_fam", "_lfam")


def classify_agents(requests: DataFrame, rules: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Attach ``agent_name``, ``os_name`` and ``device`` from a table of regex rules.

    Per field, the matching rule (pattern found anywhere) with the lowest priority,
    then lowest rule_id, among rules that set the field wins. The rule table is a
    small bounded lookup; it is evaluated as a chain of literal regex tests, so the
    request rows are classified in place without a join or shuffle.
    """
    rows = rules.orderBy("priority", "rule_id").collect()
    ua = F.col(agent)
    flags = {f"_r{i}": F.coalesce(ua.rlike(r["pattern"]), F.lit(False)) for i, r in enumerate(rows)}
    out = requests.withColumns(flags)
    fields = {}
    for field in ("agent_name", "os_name", "device"):
        expr = None
        for i, r in enumerate(rows):
            if r[field] is None:
                continue
            expr = (F.when(F.col(f"_r{i}"), F.lit(r[field])) if expr is None else expr.when(F.col(f"_r{i}"), F.lit(r[field])))
        fields[field] = expr if expr is not None else F.lit(None).cast("string")
    return out.withColumns(fields).drop(*flags.keys())


def structure_access_logs(raw: DataFrame, blocks: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, rejects) from raw shipped lines; repeated shipments count once."""
    lines = raw.select("log_id", "received_at", "host", "message").dropDuplicates(["log_id"])
    parsed = parse_lines(lines)
    rejects = parsed.filter(F.col("_reject").isNotNull()).select(
        "log_id", "host", "received_at", "message", F.col("_reject").alias("reason")
    )
    good = parsed.filter(F.col("_reject").isNull())
    good = classify_agents(enrich_networks(good, blocks), rules)
    return good.select(*REQUEST_COLUMNS), rejects
