"""Fleet-wide parsing of saved command output into relations.

Each job reads the whole captures table, keeps one command, deduplicates
repeated captures (greatest text) and turns every capture's text into rows
tagged with its device and capture time. Parsing uses Spark's regex and
array expressions only, so it runs inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.addresses import mask_is_contiguous, mask_prefix
from netsift.functions.text import strip_cr, tokens
from netsift.operators.blocks import indented_blocks
from netsift.operators.selection import greatest_per_key, latest_per_key
from netsift.sources.captures import (
    CAPTURE_KEY, capture_lines, latest_usable, screen_status, unique_captures,
)

RUNNING_CONFIG = "show running-config"
ROUTES = "show ip route connected"
BRIEF = "show ip interface brief"
NEIGHBORS = "show cdp neighbors detail"
MEMORY = "show memory statistics"
VERSION = "show version"
VLANS = "show vlan brief"
MAC_TABLE = "show mac address-table"
TRACKING = "show ip device tracking all"
NOT_FOUND = "Not found"


def _lines(captures: DataFrame, command: str) -> DataFrame:
    return capture_lines(unique_captures(captures, command))


def config_blocks(captures: DataFrame, header_regex: str = r"^interface \S+",
                  group: int = 0, command: str = RUNNING_CONFIG) -> DataFrame:
    """Header lines of saved configs with their indented child lines."""
    blocks = indented_blocks(unique_captures(captures, command), CAPTURE_KEY, header_regex, group)
    return blocks.select("device", "captured_at", "key", "lines")


def svi_helpers(captures: DataFrame) -> DataFrame:
    """Per VLAN interface stanza with a DHCP relay: its address and helper lines.

    The config is cut at '!' into stanzas; a stanza qualifies when it holds
    both 'interface Vlan' and 'ip helper-address'. Entries are the first
    'ip address' line, if any, then every helper address in text order.
    """
    caps = unique_captures(captures, RUNNING_CONFIG)
    stanzas = caps.select(
        "device", "captured_at",
        F.posexplode(F.split(strip_cr("text"), "!", -1)).alias("pos", "stanza"))
    s = F.col("stanza")
    qualified = stanzas.where(s.contains("interface Vlan") & s.contains("ip helper-address"))
    address = F.regexp_extract_all(s, F.lit(r"(ip address [^\n]*)"), 1)
    helpers = F.regexp_extract_all(s, F.lit(r"(ip helper-address \S+)"), 1)
    entries = F.concat(F.slice(address, 1, 1), helpers)
    svi = F.concat(F.lit("interface_Vlan"),
                   F.regexp_extract(s, r"interface Vlan(\d+)", 1))
    out = qualified.select("device", "captured_at", svi.alias("svi"), "pos",
                           entries.alias("entries"))
    return greatest_per_key(out, ["device", "captured_at", "svi"], ["pos", "entries"]).drop("pos")


ROUTE_LINE = r"^C[^\S\n]+(\S+) is directly connected, (\S+)\s*$"


def connected_routes(captures: DataFrame) -> DataFrame:
    """Connected subnet per interface; the last 'C' line of an interface wins."""
    lines = _lines(captures, ROUTES).where(F.col("line").rlike(ROUTE_LINE))
    routes = lines.select("device", "captured_at", "line_no",
                          F.regexp_extract("line", ROUTE_LINE, 2).alias("interface"),
                          F.regexp_extract("line", ROUTE_LINE, 1).alias("subnet"))
    best = greatest_per_key(routes, ["device", "captured_at", "interface"], ["line_no", "subnet"])
    return best.select("device", "captured_at", "interface", "subnet")


def _found(c):
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(NOT_FOUND))


def cdp_neighbors(captures: DataFrame) -> DataFrame:
    """Neighbor edges from neighbor-detail output, one per 'Device ID:' chunk."""
    caps = unique_captures(captures, NEIGHBORS).withColumn("text", strip_cr("text"))
    local = F.coalesce(F.nullif(F.regexp_extract("text", r"(\S+)#", 1), F.lit("")),
                       F.col("device"))
    chunks = caps.select(
        "device", "captured_at", local.alias("local"),
        F.posexplode(F.split("text", r"(?<!-)-{25}(?!-)", -1)).alias("chunk_no", "chunk"))
    c = F.col("chunk")
    edges = chunks.where(c.contains("Device ID:"))
    return edges.select(
        "device", "captured_at", F.col("chunk_no").cast("int"), "local",
        _found(F.regexp_extract(c, r"Device ID: (\S+)", 1)).alias("neighbor"),
        _found(F.regexp_extract(c, r"(?s)Entry address\(es\):.*IP address: ([^\n]*)", 1)).alias("ip"),
        _found(F.regexp_extract(c, r"Platform: ([^\n]*),", 1)).alias("platform"))


PORT_NAME = r"^[A-Za-z]+[0-9]+(/[0-9]+)+$"
STATUS_TEXT = r"^\s*\S+\s+\S+\s+\S+\s+\S+\s+(.*?)\s*\S+\s*$"


def interface_status(captures: DataFrame) -> DataFrame:
    """Slot/port interfaces of brief listings with address and status.

    Status is the text between the method and the protocol column, so it
    may be two words such as 'administratively down'.
    """
    lines = _lines(captures, BRIEF).withColumn("_tok", tokens("line"))
    rows = lines.where(F.get("_tok", 0).rlike(PORT_NAME))
    return rows.select(
        "device", "captured_at", F.col("line_no").cast("int"),
        F.get("_tok", 0).alias("interface"), F.get("_tok", 1).alias("ip_address"),
        F.when(F.size("_tok") >= 5, F.trim(F.regexp_extract("line", STATUS_TEXT, 1)))
        .alias("status"))


def mac_table_rows(captures: DataFrame) -> DataFrame:
    """Rows of MAC address tables: the first four tokens of each entry line.

    A line is an entry when it has at least four tokens and its second token
    contains a dot; headings and totals are skipped. VLAN stays text.
    """
    lines = _lines(captures, MAC_TABLE).withColumn("_tok", tokens("line"))
    rows = lines.where((F.size("_tok") >= 4) & F.get("_tok", 1).contains("."))
    return rows.select(
        "device", "captured_at", F.col("line_no").cast("int"),
        F.get("_tok", 0).alias("vlan"), F.get("_tok", 1).alias("mac"),
        F.get("_tok", 2).alias("type"), F.get("_tok", 3).alias("port"))


def sorted_mac_table(captures: DataFrame) -> DataFrame:
    """Each device's latest MAC table by numeric VLAN, as fixed-width lines."""
    caps = unique_captures(captures, MAC_TABLE)
    latest = latest_per_key(caps, ["device"], ["captured_at"], ["command", "text"])
    rows = mac_table_rows(latest).where(F.col("vlan").rlike(r"^[0-9]+$"))
    rows = rows.withColumn("vlan", F.col("vlan").try_cast("int")).where(F.col("vlan").isNotNull())
    w = Window.partitionBy("device").orderBy("vlan", "mac", "type", "port", "line_no")
    return rows.select(
        "device", F.row_number().over(w).cast("int").alias("pos"), "vlan", "mac", "port",
        F.format_string("%-10d%-20s%s", "vlan", "mac", "port").alias("line"))


def vlan_table(captures: DataFrame) -> DataFrame:
    """VLAN id and name pairs; a repeated id keeps the later line."""
    lines = _lines(captures, VLANS).where(F.col("line").rlike(r"^[0-9]"))
    rows = lines.select("device", "captured_at", "line_no",
                        F.regexp_extract("line", r"^([0-9]+)", 1).try_cast("int").alias("vlan_id"),
                        F.get(tokens("line"), 1).alias("vlan_name"))
    best = greatest_per_key(rows, ["device", "captured_at", "vlan_id"], ["line_no", "vlan_name"])
    return best.select("device", "captured_at", "vlan_id", "vlan_name")


# Memory pools and the 0-based token positions of their total and used bytes.
MEMORY_POOLS = [("Processor", 2, 3), ("reserve", 3, 4), ("lsmpi", 2, 3), ("Critical", 2, 3)]


def memory_usage(captures: DataFrame) -> DataFrame:
    """Percent used of the named memory pools; a repeated pool keeps its last line."""
    lines = _lines(captures, MEMORY).withColumn("_tok", tokens("line"))
    line = F.col("line")
    pool = total = used = None
    for name, t_pos, u_pos in MEMORY_POOLS:
        cond = line.contains(name)
        if pool is None:
            pool, total, used = (F.when(cond, F.lit(name)), F.when(cond, F.get("_tok", t_pos)),
                                 F.when(cond, F.get("_tok", u_pos)))
        else:
            pool, total, used = (pool.when(cond, F.lit(name)), total.when(cond, F.get("_tok", t_pos)),
                                 used.when(cond, F.get("_tok", u_pos)))
    rows = lines.select("device", "captured_at", "line_no", pool.alias("pool"),
                        total.try_cast("bigint").alias("total"),
                        used.try_cast("bigint").alias("used")).where(F.col("pool").isNotNull())
    best = greatest_per_key(rows, ["device", "captured_at", "pool"], ["line_no", "total", "used"])
    pct = F.when(F.col("total") != 0, F.col("used") / F.col("total") * 100.0)
    return best.select("device", "captured_at", "pool", "total", "used", pct.alias("used_pct"))


TRACKING_LINE = (r"^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+"
                 r"([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)")


def tracked_ips(captures: DataFrame) -> DataFrame:
    """The tracked IP of each MAC per capture; the last line of a MAC wins."""
    lines = _lines(captures, TRACKING).where(F.col("line").rlike(TRACKING_LINE))
    rows = lines.select("device", "captured_at", "line_no",
                        F.regexp_extract("line", TRACKING_LINE, 3).alias("mac"),
                        F.regexp_extract("line", TRACKING_LINE, 2).alias("ip"))
    best = greatest_per_key(rows, ["device", "captured_at", "mac"], ["line_no", "ip"])
    return best.select("device", "captured_at", "mac", "ip")


def ptr_records(captures: DataFrame, suffix: str = ".com") -> DataFrame:
    """Reverse-DNS name per queried IP from the latest saved lookup.

    The name is the last 'Name:' value ending with ``suffix`` (case-sensitive);
    failed lookups and other suffixes read 'Not found'.
    """
    lookups = captures.where(F.col("command").startswith("nslookup "))
    latest = latest_per_key(lookups, ["device"], ["captured_at", "text"], [])
    names = F.regexp_extract_all(strip_cr("text"), F.lit(r"Name:\s+(\S+)"), 1)
    matching = F.filter(names, lambda n: n.endswith(suffix))
    dns = F.coalesce(F.try_element_at(matching, F.lit(-1)), F.lit(NOT_FOUND))
    return latest.select(F.col("device").alias("ip"), dns.alias("dns"))


SERIAL_LINE = r"(?m)^Serial number"
SERIAL_VALUE = r"(?m)^Serial number[^\S\n]*:?[^\S\n]*([^\s:]\S*)?"


def device_serials(captures: DataFrame) -> DataFrame:
    """Serial number of each device from its latest version output with one.

    The value is the first token after 'Serial number' and its colon.
    """
    versions = captures.where((F.col("command") == VERSION)).withColumn("text", strip_cr("text"))
    with_serial = versions.where(F.col("text").rlike(SERIAL_LINE))
    latest = latest_per_key(with_serial, ["device"], ["captured_at", "text"], [])
    serial = F.nullif(F.regexp_extract("text", SERIAL_VALUE, 1), F.lit(""))
    return latest.select("device", serial.alias("serial"))


def extract_records(captures: DataFrame, command: str, row_regex: str,
                    fields: list[str]) -> DataFrame:
    """Caller-defined rows: one per non-overlapping match of ``row_regex``.

    Group i of the pattern fills ``fields[i-1]``; ``match_no`` counts matches
    from 0 per capture in text order.
    """
    caps = unique_captures(captures, command).withColumn("text", strip_cr("text"))
    groups = [F.regexp_extract_all("text", F.lit(row_regex), i + 1).alias(f)
              for i, f in enumerate(fields)]
    arrays = caps.select("device", "captured_at", *groups)
    zipped = arrays.select("device", "captured_at",
                           F.posexplode(F.arrays_zip(*fields)).alias("match_no", "_m"))
    return zipped.select("device", "captured_at", F.col("match_no").cast("int"),
                         *[F.col(f"_m.{f}").alias(f) for f in fields])


BRIEF_ROW = r"(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$"
BRIEF_FIELDS = ["interface", "ip_address", "ok", "method", "status", "protocol"]

# The saved parser template for brief interface listings: field names and the
# pattern each field takes, one row per line.
INTERFACE_TEMPLATE = [
    ("interface", r"\S+/\S+"),
    ("ip_address", r"\S+"),
    ("ok", r"YES|NO"),
    ("method", r"\S+"),
    ("status", r".+?"),
    ("protocol", r"up|down"),
]


def template_regex(template: list[tuple[str, str]]) -> str:
    """The row pattern of a template: its fields in order, white space between."""
    body = r"\s+".join(f"({pattern})" for _, pattern in template)
    return rf"(?m)^{body}\s*$"


def template_inventory(captures: DataFrame,
                       template: list[tuple[str, str]] = INTERFACE_TEMPLATE) -> DataFrame:
    """Current interface inventory: each device's latest usable brief listing,
    parsed with the saved template into its declared fields."""
    latest = latest_usable(captures, BRIEF)
    fields = [name for name, _ in template]
    recs = extract_records(latest, BRIEF, template_regex(template), fields)
    return recs.select("device", F.col("captured_at").alias("listed_at"), "match_no", *fields)


MASK_LINE = r" ip address (\S+) (\S+)"


def interface_netmasks(captures: DataFrame) -> DataFrame:
    """Every distinct netmask of saved configs as a prefix length."""
    configs = captures.where(F.col("command") == RUNNING_CONFIG)
    masks = configs.select(F.explode(F.regexp_extract_all(strip_cr("text"), F.lit(MASK_LINE), 2))
                           .alias("mask")).distinct()
    return masks.select("mask", mask_prefix("mask").alias("prefix"),
                        mask_is_contiguous("mask").alias("contiguous"))


def device_config_archive(captures: DataFrame) -> DataFrame:
    """Lines of each device's latest running config, when that capture is usable."""
    latest = latest_per_key(captures.where(F.col("command") == RUNNING_CONFIG), ["device"],
                            ["captured_at", "text"], [])
    usable = latest.where(screen_status() == "ok")
    return capture_lines(usable.select("device", "text")).select(
        "device", F.col("line_no").cast("int"), "line")
