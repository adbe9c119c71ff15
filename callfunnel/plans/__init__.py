"""Plans: the dataset graph, per-dataset queries and the refresh jobs that write datasets."""
