"""Token image resolution: inline base64 data, then an image URL, else missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bytes (hex) of common image formats and their media types.
PNG_SIGNATURE = "89504E470D0A1A0A"
JPEG_SIGNATURE = "FFD8FF"
GIF_SIGNATURES = ("474946383761", "474946383961")  # "GIF87a", "GIF89a"
RIFF_SIGNATURE = "52494646"  # "RIFF"
WEBP_SIGNATURE = "57454250"  # "WEBP", at offset 8
SVG_SIGNATURES = ("3C737667", "3C3F786D6C")  # "<svg", "<?xml"

BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}$"


def decoded_image(data: Column) -> Column:
    """Bytes of non-empty, well-formed base64 text; null otherwise."""
    ok = (data.isNotNull() & (F.length(data) > 0) & data.rlike(BASE64_TEXT)
          & (F.length(data) % 4 == 0))
    return F.when(ok, F.unbase64(data))


def mime_type(blob: Column) -> Column:
    """Media type from the leading bytes of an image."""
    head = F.hex(F.substring(blob, 1, 16))
    webp = head.startswith(RIFF_SIGNATURE) & (F.hex(F.substring(blob, 9, 4)) == WEBP_SIGNATURE)
    gif = head.startswith(GIF_SIGNATURES[0]) | head.startswith(GIF_SIGNATURES[1])
    svg = head.startswith(SVG_SIGNATURES[0]) | head.startswith(SVG_SIGNATURES[1])
    return (F.when(head.startswith(PNG_SIGNATURE), "image/png")
            .when(head.startswith(JPEG_SIGNATURE), "image/jpeg")
            .when(gif, "image/gif")
            .when(webp, "image/webp")
            .when(svg, "image/svg+xml")
            .otherwise("application/octet-stream"))


def resolve_image(image: Column, image_data: Column, gateway: str) -> Column:
    """Struct (kind, image_url, mime) for one token."""
    blob = decoded_image(image_data)
    is_ipfs = image.rlike(r"(?i)^ipfs://")
    cid = F.regexp_extract(image, r"(?i)^ipfs://([^/?#]*)", 1)
    path = F.regexp_extract(image, r"(?i)^ipfs://[^/?#]*([^?#]*)", 1)
    has_url = image.isNotNull() & (F.length(image) > 0)
    kind = (F.when(blob.isNotNull(), "data")
            .when(has_url & is_ipfs & (path != ""), "missing")
            .when(has_url, "url")
            .otherwise("missing"))
    url = (F.when(blob.isNotNull(), F.lit(None).cast("string"))
           .when(has_url & is_ipfs & (path == ""), F.concat(F.lit(gateway), cid))
           .when(has_url & ~is_ipfs, image))
    mime = F.when(blob.isNotNull(), mime_type(blob))
    return F.struct(kind.alias("kind"), url.alias("image_url"), mime.alias("mime"))
