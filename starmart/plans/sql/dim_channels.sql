SELECT * FROM dim_channels
