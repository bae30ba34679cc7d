"""packetlens: signature-based intrusion detection over packet captures on Spark.

The library reads packet-capture records (from catalogue tables or from raw
pcap files split into byte ranges), decodes Ethernet, IPv4, TCP and UDP
headers into columns, parses Snort-style rule lines into a joinable rule
table, matches payloads against rule patterns (exactly or within an edit
distance) and reports how often each signature fired between which hosts.

Every public function takes and returns Spark DataFrames; the heavy work is
expressed with built-in Spark SQL expressions, joins and aggregations so that
Catalyst can push filters into the scans and keep the pipeline in generated
code.  Python runs on executors only where Spark has no operator for the job:
reading raw pcap byte ranges and the optional multi-pattern automaton.
"""

from packetlens.sources.tables import load_tables, CaptureTables

__all__ = ["load_tables", "CaptureTables"]
