"""geopulse: Spark jobs for geo-tagged event streams.

Raw JSON events are decoded, validated and normalised once, then feed
hotspot counts on a latitude/longitude grid, daily city rankings, log-hygiene
reports and their streaming forms.  See README.md.
"""

__version__ = "0.1.0"
