"""Ready-made jobs: each takes a session and the folder holding the tables.

``readings`` works on the meter export, ``points`` on the point store,
``messages`` on the raw reading topic (batch and streaming), and ``models`` fits
the MLlib models. Every job returns a DataFrame; jobs that persist a table write
it under the shared working folder and return the table as written.
"""
