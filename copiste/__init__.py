"""copiste: reconcile and analyse exam grades for many exams at once on Spark.

Roster workbooks and marking-tool result exports are read as tables, papers are checked
and set aside with a reason, grades are transferred onto rosters without disturbing their
layout, and attendance, pass rates, grade distributions and bonus effects are reported
per exam. See ``copiste.plans`` for the jobs and ``copiste.operators`` for the building
blocks they are made of.
"""

from copiste.plans.batch import ExamBatch

__all__ = ["ExamBatch"]
