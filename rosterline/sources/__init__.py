"""Inputs: the data folder's tables, .xlsx reading and the distributed
workbook scan of a landing folder."""
