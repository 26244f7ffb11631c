"""Sources and sinks: table loading, scans of sheets, files, genomes, regions, reads and depth."""
