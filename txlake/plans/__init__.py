"""The jobs, by subject.

In each package, ``queries`` holds the entry points. They take a session and the folder of source tables and
return a DataFrame. Those that store something also take ``into``, a ``Destination``; without one they use a
new scratch folder. The other modules work on DataFrames and paths of the caller's choice.
"""
