"""Adverse event reports enriched with product directory and recall data.

Identifies the manufacturers, indications and patient groups most often involved in serious reports.
``drug_reports`` is loaded by receive date, with codes mapped to labels. ``drug_files`` is merged insert-only, so
the first record of a product or recall is never updated. All three tables join on ``product_ndc``. A report can
list multiple drugs, so analyses count distinct reports.
"""
