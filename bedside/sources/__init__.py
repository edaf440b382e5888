"""Sources and sinks: typed table scans, the BMI line parser and named-table sinks."""
