"""DataFrame-to-DataFrame operators for ratings analytics and recommendations."""
