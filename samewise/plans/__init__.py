"""End-to-end linkage jobs that read sources and write matches and a quality report."""
