"""Sources and sinks: cell-grid tabs, workbook stores, JSON tabs and folders, catalogs."""
