"""tallyfold: Spark jobs that turn messy periodic spreadsheet submissions into warehouse tables.

The library reads submissions whose cells are all text, cleans and conforms them, maps
free text through dictionaries, gates bad files, assigns surrogate keys, appends
versioned snapshots, applies sparse corrections and reconciles control totals.  Every
step is a ``DataFrame -> DataFrame`` function or a ``Column`` builder, so a whole batch
of files is one lazy plan that Catalyst optimises and Spark runs in parallel.

Sub-packages:

* ``functions`` - scalar ``Column`` builders (whitespace, case, folding, numbers, dates).
* ``sources``   - table scans, file manifests, CSV/XLSX/HTML readers and sinks.
* ``operators`` - cleaning, quality checks, dictionaries, dimensions, versions, audits.
* ``plans``     - dataset specs and the end-to-end loaders built from the operators.
* ``streaming`` - Structured Streaming versions of the running totals and news intake.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
