-- Location hierarchy with upper-case names and typed stamps.
SELECT LOCATION_LVL_ID1, LOCATION_LVL_NM1, LOCATION_LVL_DESC1, LOCATION_LVL_ID2, LOCATION_LVL_NM2, LOCATION_LVL_DESC2, LOCATION_LVL_ID3, LOCATION_LVL_NM3, LOCATION_LVL_DESC3, LOCATION_LVL_ID4, LOCATION_LVL_NM4, LOCATION_LVL_DESC4, LOCATION_LVL_ID5, LOCATION_LVL_NM5, LOCATION_LVL_DESC5, LOCATION_ID, LOCATION_NM, LOCATION_DESC, CAST(try_strptime(trim(open_dttm), '%d%b%Y:%H:%M:%S') AS TIMESTAMP) AS OPEN_DTTM, CAST(try_strptime(trim(close_dttm), '%d%b%Y:%H:%M:%S') AS TIMESTAMP) AS CLOSE_DTTM, CAST(try_strptime(trim(modified_dttm), '%d%b%Y:%H:%M:%S') AS TIMESTAMP) AS MODIFIED_DTTM, delete_flg AS DELETE_FLG FROM in_location
