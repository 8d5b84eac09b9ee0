"""Jobs: each function takes a session and the folder holding the archive tables.

Every job reads the archive tables it needs, composes operators into one lazy
plan and returns a DataFrame.  Jobs that must leave a stage table or report
behind write it under a fresh folder inside the session's shared checkpoint
folder and return the rows read back from it.
"""
