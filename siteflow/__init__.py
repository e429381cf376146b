"""siteflow: Spark jobs over the data a small web application produces.

The application has a home page, a login form (email, password and a
"remember me" checkbox) and an admin site.  Its raw data is a request log,
decoded login form posts, an account snapshot with a change feed, a
server-side session store and an admin action log.  This package turns
those into validated, deduplicated, route-attributed tables and reports.

Layout:

* ``sources``   – explicit schemas and readers (batch and streaming).
* ``functions`` – Column expressions: URL paths, email rules, session
  payload decoding, percent decoding.
* ``operators`` – reusable DataFrame operators (route attribution, record
  validation, deduplication, sessionization, connected components, ...).
* ``plans``     – the named report and batch jobs, each ``(spark, base_dir)``.
* ``streaming`` – Structured Streaming versions of the intake, routing,
  merge and alerting jobs.
"""

__all__ = ["__version__"]
__version__ = "0.3.0"
