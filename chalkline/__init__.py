"""chalkline: a Spark-native warehouse for multi-tenant K-12 school data.

Raw JSON documents pulled from school-data APIs land in one shared envelope
layout.  chalkline resolves repeated pulls, updates and tombstones into current
records, applies user-supplied rule tables (crosswalks), and builds attendance,
enrollment, grades, discipline, program and assessment models as plain
``DataFrame -> DataFrame`` functions that Catalyst plans end to end.
"""

__version__ = "0.1.0"
